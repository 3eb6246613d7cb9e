WITH docs AS (
    SELECT id, customer.phone AS phone FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
), digits AS (
    SELECT id, phone,
           regexp_replace(CASE WHEN strpos(phone, 'x') > 0 THEN substring(phone, 1, strpos(phone, 'x') - 1) ELSE phone END,
                          '[^0-9]', '', 'g') AS d
    FROM docs
)
SELECT id AS transaction_id,
       substring(d, greatest(length(d) - 9, 1), 3) || '-' || substring(d, greatest(length(d) - 6, 1), 3) || '-'
           || substring(d, greatest(length(d) - 3, 1), 4) AS phone
FROM digits
