WITH docs AS (
    SELECT id, customer.phone AS phone FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
)
SELECT id AS transaction_id,
       CASE WHEN strpos(phone, 'x') > 0 AND length(phone) - strpos(phone, 'x') > 1
            THEN substring(phone, strpos(phone, 'x') + 1) END AS extension
FROM docs
