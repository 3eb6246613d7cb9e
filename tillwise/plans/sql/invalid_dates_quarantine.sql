WITH per_id AS (
    SELECT id, arg_min(date, (loaded_at, batch_file)) AS date, min(batch_file) AS batch_file,
           arg_min({'d': date}, (loaded_at, batch_file)).d AS first_date
    FROM purchase_docs GROUP BY id
)
SELECT id, first_date AS date, batch_file FROM per_id
WHERE first_date IS NULL OR NOT regexp_matches(first_date, '^[0-9]{8}$') OR try_strptime(first_date, '%Y%m%d') IS NULL
