WITH people AS (
    SELECT seq, any_value({'k': customer_key}).k AS customer_key, min(run_date) AS run_date
    FROM shopper_records JOIN order_runs USING (seq) GROUP BY seq
),
customers AS (
    SELECT run_date, (SELECT coalesce(max(customer_id), 0) FROM loaded_customers_dim) + row_number() OVER (ORDER BY run_date, seq) AS id
    FROM (FROM people QUALIFY row_number() OVER (PARTITION BY coalesce('k' || customer_key, 's' || seq) ORDER BY run_date, seq) = 1)
),
given AS (SELECT run_date, count(*) AS new_customers, min(id) AS first_id, max(id) AS last_id FROM customers GROUP BY run_date),
priced AS (
    SELECT run_date, count(price.seq) AS lines, CAST(sum(CAST(price_cad AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_cad
    FROM people LEFT JOIN {priced_lines} price USING (seq) GROUP BY run_date
)
SELECT run_date, count(*) AS documents, coalesce(any_value(new_customers), 0) AS new_customers, any_value(first_id) AS first_id,
       any_value(last_id) AS last_id, any_value(lines) AS lines, any_value(total_cad) AS total_cad
FROM people JOIN priced USING (run_date) LEFT JOIN given USING (run_date) GROUP BY run_date
