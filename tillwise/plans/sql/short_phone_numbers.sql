WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
p AS (
    SELECT id AS transaction_id, customer.phone AS phone,
           regexp_replace(CASE WHEN strpos(customer.phone, 'x') > 0
                               THEN substring(customer.phone, 1, strpos(customer.phone, 'x') - 1)
                               ELSE customer.phone END, '[^0-9]', '', 'g') AS d
    FROM docs WHERE customer.phone IS NOT NULL
)
SELECT transaction_id, phone, CAST(length(d) AS INTEGER) AS digits,
       substring(d, greatest(length(d) - 9, 1), 3) || '-' || substring(d, greatest(length(d) - 6, 1), 3) || '-'
           || substring(d, greatest(length(d) - 3, 1), 4) AS formatted
FROM p
WHERE length(d) < 10 OR length(d) > 11 OR (length(d) = 11 AND NOT starts_with(d, '1'))
