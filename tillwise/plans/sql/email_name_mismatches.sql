WITH rows AS (SELECT DISTINCT customer.id AS customer_id, customer.name AS name, customer.email AS email FROM purchase_docs),
x AS (
    SELECT *, regexp_replace(name, '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS expected_local,
           CASE WHEN contains(email, '@') THEN regexp_extract(email, '(?s)^(.*)@[^@]*$', 1) END AS local
    FROM rows
)
SELECT customer_id, name, email, expected_local FROM x
WHERE email IS NULL OR name IS NULL OR NOT contains(email, '@') OR local <> expected_local
