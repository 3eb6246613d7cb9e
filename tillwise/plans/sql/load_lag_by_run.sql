WITH r AS (
    SELECT id, CAST(nullif(regexp_extract(batch_file, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS run_date, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day FROM purchase_docs
),
f AS (SELECT id, min(run_date) AS first_run FROM r GROUP BY id)
SELECT r.run_date, count(*) AS documents, count(DISTINCT r.id) AS distinct_ids,
       count(*) FILTER (WHERE r.run_date > f.first_run) AS replays,
       CAST(max(datediff('day', r.day, r.run_date)) AS INTEGER) AS max_lag_days
FROM r JOIN f ON r.id = f.id GROUP BY r.run_date
