WITH RECURSIVE rows AS (
    SELECT customer.id AS customer_id, customer.card_number AS card_number, customer.email AS email FROM purchase_docs
    UNION
    SELECT customer_id, card_number, email FROM loaded_customers_dim
),
ids AS (SELECT DISTINCT customer_id FROM rows WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT customer_id, key FROM (
        SELECT customer_id, CASE WHEN length(regexp_replace(card_number, '[^0-9]', '', 'g')) >= 15
                                 THEN 'card:' || regexp_replace(card_number, '[^0-9]', '', 'g') END AS key FROM rows
        UNION ALL
        SELECT customer_id, 'mail:' || lower(email) FROM rows
    ) WHERE key IS NOT NULL AND customer_id IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.key = b.key
),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM ids
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
comp AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
