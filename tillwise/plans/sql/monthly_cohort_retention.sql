WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
m AS (SELECT customer.id AS customer_id, date_trunc('month', CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime(date, '%Y%m%d')::DATE END) AS mo FROM docs),
v AS (SELECT DISTINCT customer_id, mo FROM m WHERE customer_id IS NOT NULL AND mo IS NOT NULL),
c AS (SELECT customer_id, min(mo) AS cm FROM v GROUP BY 1),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
    SELECT c.cm, CAST(datediff('month', c.cm, v.mo) AS INTEGER) AS month_offset, count(*) AS active
    FROM v JOIN c ON v.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT strftime(a.cm, '%Y-%m') AS cohort, a.month_offset, s.cohort_size, a.active,
       CAST(a.active AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cm = s.cm
