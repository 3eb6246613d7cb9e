SELECT CAST(coalesce(max(customer_id), 0) AS BIGINT) AS max_customer_id FROM loaded_customers_dim
