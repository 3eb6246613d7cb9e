WITH delivered AS (
    SELECT id, CAST(loaded_at AS DATE) AS load_day, date, CASE WHEN len(items) > 0 THEN 1 ELSE 0 END AS transactions,
           coalesce(len(items), 0) AS items,
           coalesce(list_sum(list_transform(items, lambda e: CAST(e.price AS DECIMAL(10,2)))), 0) AS revenue
    FROM purchase_docs
    QUALIFY row_number() OVER (PARTITION BY id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, batch_file DESC) = 1
),
valid AS (SELECT *, lead(load_day) OVER (PARTITION BY id ORDER BY load_day) AS until FROM delivered),
signed AS (
    SELECT load_day, date, transactions, items, revenue FROM valid
    UNION ALL SELECT until, date, -transactions, -items, -revenue FROM valid WHERE until IS NOT NULL
),
changes AS (
    SELECT load_day, date, sum(transactions) AS t, sum(items) AS i, CAST(sum(revenue) AS DECIMAL(20,2)) AS r
    FROM signed GROUP BY load_day, date
)
SELECT load_day, date AS transaction_date, CAST(t AS BIGINT) AS transactions_change, CAST(i AS BIGINT) AS items_change,
       r AS revenue_change, CAST(sum(r) OVER (PARTITION BY date ORDER BY load_day) AS DECIMAL(20,2)) AS revenue_after
FROM changes QUALIFY t <> 0 OR i <> 0 OR r <> 0
