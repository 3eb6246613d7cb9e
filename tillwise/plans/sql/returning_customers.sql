WITH shop AS (SELECT DISTINCT * FROM shopper_records WHERE customer_key IS NOT NULL),
agg AS (
    SELECT customer_key, min(seq) AS first_seq,
           arg_min({'name': name, 'address': address, 'phone': phone, 'card_number': card_number}, seq) AS a,
           count(DISTINCT seq) AS transactions,
           count(DISTINCT {'name': name, 'address': address, 'phone': phone, 'card_number': card_number}) AS variants
    FROM shop GROUP BY customer_key
)
SELECT customer_key, first_seq, a.name AS name, a.address AS address, a.phone AS phone, a.card_number AS card_number,
       transactions, variants > 1 AS changed
FROM agg
