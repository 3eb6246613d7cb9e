WITH raw AS (
    SELECT *, regexp_replace(CASE WHEN strpos(customer.phone, 'x') > 0
                                  THEN substring(customer.phone, 1, strpos(customer.phone, 'x') - 1)
                                  ELSE customer.phone END, '[^0-9]', '', 'g') AS d
    FROM purchase_docs
),
attrs AS (
    SELECT id, date, loaded_at, customer.id AS customer_id,
           split_part(customer.name, ' ', 1) AS first_name, split_part(customer.name, ' ', 2) AS last_name,
           customer.email AS email,
           substring(d, greatest(length(d) - 9, 1), 3) || '-' || substring(d, greatest(length(d) - 6, 1), 3) || '-'
               || substring(d, greatest(length(d) - 3, 1), 4) AS phone,
           CASE WHEN strpos(customer.phone, 'x') > 0 AND length(customer.phone) - strpos(customer.phone, 'x') > 1
                THEN substring(customer.phone, strpos(customer.phone, 'x') + 1) END AS extension,
           customer.address AS address, customer.card_number AS card_number
    FROM raw WHERE customer.id IS NOT NULL
)
SELECT customer_id, first_name, last_name, email, phone, extension, address, card_number, loaded_at AS last_loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, date DESC NULLS LAST, id DESC) AS rk
    FROM attrs
) WHERE rk = 1
