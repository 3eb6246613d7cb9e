WITH owned AS (
    SELECT id, min(CAST(nullif(regexp_extract(batch_file, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)) AS run_date, arg_min({'c': customer.id}, (loaded_at, batch_file)).c AS customer_id
    FROM purchase_docs GROUP BY id
),
firsts AS (SELECT customer_id, min(run_date) AS first_run FROM owned WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT o.run_date, count(*) AS documents,
       count(*) FILTER (WHERE o.customer_id IS NOT NULL AND o.run_date > f.first_run) AS returning,
       CAST(count(*) FILTER (WHERE o.customer_id IS NOT NULL AND o.run_date > f.first_run) AS DOUBLE) / count(*) AS returning_share
FROM owned o LEFT JOIN firsts f ON o.customer_id = f.customer_id
GROUP BY o.run_date
