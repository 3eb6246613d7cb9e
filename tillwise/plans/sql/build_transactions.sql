WITH lines AS (SELECT DISTINCT * FROM order_lines),
cat AS (
    SELECT trim(product_id, '"') AS product_id,
           min(CASE WHEN regexp_matches(trim(price_inr, '"'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
                    THEN CAST(trim(trim(price_inr, '"')) AS DOUBLE) END) AS price_inr
    FROM product_catalog GROUP BY 1
),
snap AS (
    SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS rate_date,
           arg_min(rates, fetched_at)['cad'] AS cad, arg_min(rates, fetched_at)['inr'] AS inr
    FROM fx_rates GROUP BY file_name
),
cross_rate AS (SELECT rate_date, cad / inr AS inr_to_cad FROM snap WHERE inr <> 0 AND cad IS NOT NULL),
joined AS (
    SELECT l.seq, l.pos, l.date, l.product_id, c.price_inr * r.inr_to_cad AS x
    FROM lines l
    LEFT JOIN cat c ON l.product_id = c.product_id
    LEFT JOIN cross_rate r
        ON r.rate_date = CASE WHEN regexp_matches(l.date, '^[0-9]{8}$') THEN try_strptime(l.date, '%Y%m%d')::DATE END
),
split AS (SELECT *, x * 100 AS y, x * 134217729.0 AS c FROM joined),
err AS (SELECT *, ((c - (c - x)) * 100 - y) + (x - (c - (c - x))) * 100 AS e FROM split),
priced AS (
    SELECT seq, pos, date, product_id,
           (CASE WHEN y - floor(y) = 0.5 AND e <> 0 THEN floor(y) + (CASE WHEN e > 0 THEN 1 ELSE 0 END)
                 WHEN y - floor(y) = 0.5 THEN floor(y) + abs(floor(y) % 2)
                 ELSE round(y) END) / 100.0 AS price_cad
    FROM err
),
shop AS (SELECT DISTINCT * FROM shopper_records),
hw AS (SELECT coalesce(max(customer_id), 0) AS h FROM loaded_customers_dim),
cust AS (
    SELECT customer_key, min(seq) AS first_seq,
           arg_min({'name': name, 'address': address, 'phone': phone, 'card_number': card_number}, seq) AS a
    FROM shop WHERE customer_key IS NOT NULL GROUP BY customer_key
    UNION ALL
    SELECT customer_key, seq, {'name': name, 'address': address, 'phone': phone, 'card_number': card_number}
    FROM shop WHERE customer_key IS NULL
),
ids AS (SELECT *, (SELECT h FROM hw) + row_number() OVER (ORDER BY first_seq) AS customer_id FROM cust),
per_seq AS (
    SELECT s.seq, i.customer_id, i.a FROM shop s JOIN ids i ON s.customer_key = i.customer_key
    UNION ALL
    SELECT first_seq, customer_id, a FROM ids WHERE customer_key IS NULL
),
baskets AS (
    SELECT seq, min(date) AS date,
           list({'product_id': product_id, 'price': price_cad} ORDER BY pos, product_id, price_cad) AS items
    FROM priced GROUP BY seq
)
SELECT lower(md5(CAST(p.seq AS VARCHAR))) AS id, p.seq, b.date,
       CAST('1200' || CAST(coalesce(len(b.items), 0) AS VARCHAR) AS INTEGER) AS store_id,
       coalesce(b.items, []::STRUCT(product_id VARCHAR, price DOUBLE)[]) AS items,
       {'id': CAST(p.customer_id AS BIGINT), 'name': p.a.name,
        'email': regexp_replace(p.a.name, '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') || '@email.com',
        'address': replace(p.a.address, chr(10), ', '), 'phone': p.a.phone, 'card_number': p.a.card_number} AS customer
FROM per_seq p LEFT JOIN baskets b ON p.seq = b.seq
