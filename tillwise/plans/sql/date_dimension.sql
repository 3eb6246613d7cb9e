WITH docs AS (SELECT id, arg_min({'d': date}, {'l': loaded_at, 'b': batch_file}).d AS date FROM purchase_docs GROUP BY id),
days AS (SELECT CAST(unnest(range(DATE '2024-03-02', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT strftime(day, '%Y%m%d') AS date_key, strftime(day, '%Y-%m-%d') AS iso_date,
       CAST(day - DATE '2024-03-02' AS INTEGER) AS day_offset, count(id) AS transactions
FROM days LEFT JOIN docs ON docs.date = strftime(day, '%Y%m%d')
GROUP BY day
