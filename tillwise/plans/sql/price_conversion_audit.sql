WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
elems AS (
    SELECT d.id AS transaction_id, CAST(u.pos AS INTEGER) AS item_position, d.date,
           d.items[u.pos].product_id AS product_id, d.items[u.pos].price AS price
    FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
),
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
    SELECT e.*, c.price_inr, r.inr_to_cad, c.price_inr * r.inr_to_cad AS x
    FROM elems e
    LEFT JOIN cat c ON e.product_id = c.product_id
    LEFT JOIN cross_rate r
        ON r.rate_date = CASE WHEN regexp_matches(e.date, '^[0-9]{8}$') THEN try_strptime(e.date, '%Y%m%d')::DATE END
),
split AS (SELECT *, x * 100 AS y, x * 134217729.0 AS c FROM joined),
err AS (SELECT *, ((c - (c - x)) * 100 - y) + (x - (c - (c - x))) * 100 AS e FROM split),
expected AS (
    SELECT *, (CASE WHEN y - floor(y) = 0.5 AND e <> 0 THEN floor(y) + (CASE WHEN e > 0 THEN 1 ELSE 0 END)
                    WHEN y - floor(y) = 0.5 THEN floor(y) + abs(floor(y) % 2)
                    ELSE round(y) END) / 100.0 AS expected_price
    FROM err
)
SELECT transaction_id, item_position, product_id, price, expected_price,
       CASE WHEN price IS NULL THEN 'no_price' WHEN price_inr IS NULL THEN 'no_catalog_price'
            WHEN inr_to_cad IS NULL THEN 'no_rate' ELSE 'mismatch' END AS reason
FROM expected
WHERE price IS NULL OR expected_price IS NULL OR price <> expected_price
