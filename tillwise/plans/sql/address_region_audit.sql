WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
r AS (
    SELECT id AS transaction_id, customer.address AS address,
           CASE WHEN customer.address IS NULL THEN 'missing'
                WHEN contains(customer.address, chr(10)) THEN 'multiline'
                WHEN NOT (contains(customer.address, 'Québec') OR contains(customer.address, 'QC')) THEN 'region'
                WHEN contains(customer.address, 'Suite') OR contains(customer.address, 'Apt.') THEN 'unit' END AS reason
    FROM docs
)
SELECT * FROM r WHERE reason IS NOT NULL
