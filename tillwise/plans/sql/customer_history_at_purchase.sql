WITH docs AS (
    SELECT id, customer.id AS customer_id, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS day,
           loaded_at, coalesce(list_sum(list_transform(items, lambda e: CAST(e.price AS DECIMAL(10,2)))), 0) AS spend
    FROM purchase_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) = 1
),
dated AS (SELECT * FROM docs WHERE customer_id IS NOT NULL AND day IS NOT NULL)
SELECT d.id AS transaction_id, d.customer_id, d.day, d.loaded_at, count(e.id) AS known_purchases,
       CAST(coalesce(sum(e.spend), 0) AS DECIMAL(20,2)) AS known_spend, max(e.day) AS last_known_day
FROM dated d LEFT JOIN dated e ON e.customer_id = d.customer_id AND e.loaded_at < d.loaded_at AND e.day <= d.day
GROUP BY ALL
