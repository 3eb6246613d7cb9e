WITH new_rows AS (
WITH rows AS (
    SELECT customer.id AS customer_id, customer.name AS name, customer.email AS email,
           customer.address AS address, customer.card_number AS card_number, customer.phone AS phone,
           regexp_replace(CASE WHEN strpos(customer.phone, 'x') > 0
                               THEN substring(customer.phone, 1, strpos(customer.phone, 'x') - 1)
                               ELSE customer.phone END, '[^0-9]', '', 'g') AS d
    FROM purchase_docs
)
SELECT DISTINCT customer_id,
       split_part(name, ' ', 1) AS first_name,
       split_part(name, ' ', 2) AS last_name,
       email,
       substring(d, greatest(length(d) - 9, 1), 3) || '-' || substring(d, greatest(length(d) - 6, 1), 3) || '-'
           || substring(d, greatest(length(d) - 3, 1), 4) AS phone,
       CASE WHEN strpos(phone, 'x') > 0 AND length(phone) - strpos(phone, 'x') > 1
            THEN substring(phone, strpos(phone, 'x') + 1) END AS extension,
       address, card_number
FROM rows
)
SELECT customer_id, first_name, last_name, email, phone, extension, address, card_number FROM loaded_customers_dim
UNION ALL
SELECT * FROM new_rows n
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_customers_dim d
    WHERE d.customer_id IS NOT DISTINCT FROM n.customer_id AND d.first_name IS NOT DISTINCT FROM n.first_name
      AND d.last_name IS NOT DISTINCT FROM n.last_name AND d.email IS NOT DISTINCT FROM n.email
      AND d.phone IS NOT DISTINCT FROM n.phone AND d.extension IS NOT DISTINCT FROM n.extension
      AND d.address IS NOT DISTINCT FROM n.address AND d.card_number IS NOT DISTINCT FROM n.card_number
)
