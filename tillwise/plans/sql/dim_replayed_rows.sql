SELECT customer_id, first_name, last_name, email, phone, extension, address, card_number, count(*) AS copies
FROM loaded_customers_dim
GROUP BY ALL HAVING count(*) > 1
