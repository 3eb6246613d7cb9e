WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_date AS (
    SELECT date, count(*) AS lines,
           CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day
    FROM lines GROUP BY date
),
snap AS (
    SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS rate_date,
           arg_min(rates, fetched_at)['cad'] AS cad, arg_min(rates, fetched_at)['inr'] AS inr
    FROM fx_rates GROUP BY file_name
)
SELECT p.date, p.lines,
       CASE WHEN p.day IS NULL THEN 'invalid_date' WHEN s.rate_date IS NULL THEN 'no_document' ELSE 'missing_rate' END
           AS reason
FROM per_date p LEFT JOIN snap s ON s.rate_date = p.day
WHERE p.day IS NULL OR s.rate_date IS NULL OR s.inr IS NULL OR s.cad IS NULL OR s.inr = 0
