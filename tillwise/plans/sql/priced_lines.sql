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
    SELECT l.seq, l.pos, l.date, l.product_id, c.price_inr, r.inr_to_cad,
           c.price_inr * r.inr_to_cad AS x
    FROM lines l
    LEFT JOIN cat c ON l.product_id = c.product_id
    LEFT JOIN cross_rate r
        ON r.rate_date = CASE WHEN regexp_matches(l.date, '^[0-9]{8}$') THEN try_strptime(l.date, '%Y%m%d')::DATE END
),
split AS (
    SELECT *, x * 100 AS y, x * 134217729.0 AS c FROM joined
),
err AS (
    SELECT *, ((c - (c - x)) * 100 - y) + (x - (c - (c - x))) * 100 AS e FROM split
)
SELECT seq, pos, date, product_id, price_inr, inr_to_cad,
       (CASE WHEN y - floor(y) = 0.5 AND e <> 0 THEN floor(y) + (CASE WHEN e > 0 THEN 1 ELSE 0 END)
             WHEN y - floor(y) = 0.5 THEN floor(y) + abs(floor(y) % 2)
             ELSE round(y) END) / 100.0 AS price_cad
FROM err
