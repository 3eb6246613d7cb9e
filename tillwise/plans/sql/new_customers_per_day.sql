WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
m AS (SELECT customer.id AS customer_id, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day FROM docs),
f AS (SELECT customer_id, min(day) AS first_day FROM m WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY 1)
SELECT first_day, count(*) AS new_customers FROM f GROUP BY 1
