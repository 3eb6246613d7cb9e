WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
m AS (
    SELECT id, customer.id AS customer_id, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END AS day, coalesce(len(items), 0) AS n_items,
           (SELECT CAST(sum(CAST(e.price AS DECIMAL(10,2))) AS DECIMAL(20,2)) FROM unnest(items) AS t(e)) AS total
    FROM docs
)
SELECT customer_id, count(*) AS transactions, CAST(sum(n_items) AS BIGINT) AS items,
       coalesce(CAST(sum(total) AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2))) AS spend,
       min(day) AS first_date, max(day) AS last_date
FROM m WHERE customer_id IS NOT NULL GROUP BY customer_id
