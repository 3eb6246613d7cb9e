WITH days AS (SELECT CAST(d AS DATE) AS rate_date FROM range(DATE '2024-03-02', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
snap AS (
    SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS rate_date,
           arg_min(rates, fetched_at)['cad'] AS cad, arg_min(rates, fetched_at)['inr'] AS inr
    FROM fx_rates GROUP BY file_name
)
SELECT d.rate_date, s.rate_date IS NOT NULL AS has_document
FROM days d LEFT JOIN snap s ON s.rate_date = d.rate_date
WHERE s.rate_date IS NULL OR s.inr IS NULL OR s.cad IS NULL OR s.inr = 0
