WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
m AS (SELECT id, customer.id AS customer_id, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day FROM docs),
v AS (SELECT * FROM m WHERE customer_id IS NOT NULL AND day IS NOT NULL),
l AS (SELECT *, lag(day) OVER (PARTITION BY customer_id ORDER BY day, id) AS previous_day FROM v)
SELECT id AS transaction_id, customer_id, day, previous_day, CAST(datediff('day', previous_day, day) AS INTEGER) AS gap_days
FROM l WHERE previous_day IS NOT NULL
