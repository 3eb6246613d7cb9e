WITH c AS (
    SELECT customer_id, CAST(max(last_date) OVER () - last_date AS INTEGER) AS recency_days,
           transactions AS frequency, spend AS monetary, count(*) OVER () AS n
    FROM {customer_lifetime_value} WHERE last_date IS NOT NULL
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n AS INTEGER) AS m_score
FROM c
