WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
)
SELECT CAST(len(items) AS INTEGER) AS n_items, count(*) AS transactions,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM docs) AS share
FROM docs GROUP BY 1
