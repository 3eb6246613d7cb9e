WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
fact AS (
    SELECT CASE WHEN regexp_matches(d.date, '^[0-9]{8}$') THEN try_strptime(d.date, '%Y%m%d')::DATE END AS day,
           CAST(d.items[u.pos].price AS DECIMAL(10,2)) AS item_price
    FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
),
daily AS (SELECT day, CAST(sum(item_price) AS DECIMAL(20,2)) AS revenue_cad FROM fact WHERE day IS NOT NULL GROUP BY day),
snap AS (
    SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS rate_date,
           arg_min(rates, fetched_at)['cad'] AS cad
    FROM fx_rates GROUP BY file_name
)
SELECT d.day, d.revenue_cad, s.cad, CASE WHEN s.cad <> 0 THEN CAST(d.revenue_cad AS DOUBLE) / s.cad END AS revenue_eur
FROM daily d LEFT JOIN snap s ON s.rate_date = d.day
