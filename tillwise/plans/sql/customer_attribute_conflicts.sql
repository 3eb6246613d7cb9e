WITH dim AS (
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
SELECT customer_id, count(*) AS attribute_sets,
       list_filter([
        CASE WHEN count(DISTINCT {'v': first_name}) > 1 THEN 'first_name' END,
        CASE WHEN count(DISTINCT {'v': last_name}) > 1 THEN 'last_name' END,
        CASE WHEN count(DISTINCT {'v': email}) > 1 THEN 'email' END,
        CASE WHEN count(DISTINCT {'v': phone}) > 1 THEN 'phone' END,
        CASE WHEN count(DISTINCT {'v': extension}) > 1 THEN 'extension' END,
        CASE WHEN count(DISTINCT {'v': address}) > 1 THEN 'address' END,
        CASE WHEN count(DISTINCT {'v': card_number}) > 1 THEN 'card_number' END
       ], lambda x: x IS NOT NULL) AS differing
FROM dim WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
