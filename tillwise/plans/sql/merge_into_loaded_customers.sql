WITH stored AS (
    SELECT * FROM loaded_customers_dim
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
                               phone NULLS FIRST, extension NULLS FIRST, address NULLS FIRST, card_number NULLS FIRST) = 1
),
incoming AS (SELECT * EXCLUDE (last_loaded_at) FROM {customer_current_merge}),
same AS (SELECT customer_id FROM (FROM incoming INTERSECT FROM stored))
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM stored) THEN 'insert'
               WHEN customer_id IN (FROM same) THEN 'unchanged' ELSE 'update' END AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM incoming)
