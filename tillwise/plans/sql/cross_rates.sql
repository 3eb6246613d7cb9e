WITH one AS (
    SELECT file_name, arg_min(rates, fetched_at) AS rates FROM fx_rates GROUP BY file_name
), snap AS (
    SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS rate_date,
           rates['inr'] AS inr, rates['cad'] AS cad
    FROM one
)
SELECT rate_date, CASE WHEN inr <> 0 THEN cad / inr END AS inr_to_cad,
       (CASE WHEN inr <> 0 THEN cad / inr END) IS NOT NULL AS usable
FROM snap
