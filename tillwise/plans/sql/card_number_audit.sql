WITH pairs AS (SELECT DISTINCT customer.id AS customer_id, customer.card_number AS card_number FROM purchase_docs)
SELECT customer_id, card_number,
       CASE WHEN card_number IS NULL OR card_number = '' THEN 'missing'
            WHEN regexp_matches(regexp_replace(card_number, '[ -]', '', 'g'), '^[0-9]{16}$') THEN 'formatted'
            ELSE 'length' END AS issue,
       CAST(coalesce(length(regexp_replace(card_number, '[^0-9]', '', 'g')), 0) AS INTEGER) AS digits
FROM pairs
WHERE card_number IS NULL OR NOT regexp_matches(card_number, '^[0-9]{16}$')
