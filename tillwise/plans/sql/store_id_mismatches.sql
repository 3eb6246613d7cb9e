WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
)
SELECT id, CAST(store_id AS INTEGER) AS store_id, CAST(len(items) AS INTEGER) AS item_count,
       CAST('1200' || CAST(len(items) AS VARCHAR) AS INTEGER) AS expected_store_id
FROM docs
WHERE store_id IS DISTINCT FROM CAST('1200' || CAST(len(items) AS VARCHAR) AS INTEGER)
