WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
m AS (SELECT id, customer.id AS customer_id, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day FROM docs),
v AS (SELECT * FROM m WHERE customer_id IS NOT NULL AND day IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day, id) > 1 AS is_repeat FROM v
)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS transactions, count(*) FILTER (WHERE is_repeat) AS repeat_transactions,
       CAST(count(*) FILTER (WHERE is_repeat) AS DOUBLE) / count(*) AS repeat_rate
FROM r GROUP BY 1
