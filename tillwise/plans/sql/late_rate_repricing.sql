WITH arrivals AS (SELECT seq, min(loaded_at) AS arrived_at FROM order_runs GROUP BY seq),
fetched AS (
    SELECT regexp_extract(file_name, '([0-9]{4})-([0-9]{2})-([0-9]{2})\.json$', ['y', 'm', 'd']) AS day, min(fetched_at) AS rate_fetched_at
    FROM fx_rates GROUP BY ALL
)
SELECT seq, pos, date, product_id, arrived_at, rate_fetched_at, price_cad
FROM {priced_lines} p JOIN arrivals USING (seq) JOIN fetched ON day.y || day.m || day.d = p.date
WHERE price_cad IS NOT NULL AND rate_fetched_at > arrived_at
