WITH raw AS (
    SELECT *, regexp_replace(CASE WHEN strpos(customer.phone, 'x') > 0
                                  THEN substring(customer.phone, 1, strpos(customer.phone, 'x') - 1)
                                  ELSE customer.phone END, '[^0-9]', '', 'g') AS d
    FROM purchase_docs
),
attrs AS (
    SELECT id, date, loaded_at, customer.id AS customer_id,
           split_part(customer.name, ' ', 1) AS first_name, split_part(customer.name, ' ', 2) AS last_name,
           customer.email AS email,
           substring(d, greatest(length(d) - 9, 1), 3) || '-' || substring(d, greatest(length(d) - 6, 1), 3) || '-'
               || substring(d, greatest(length(d) - 3, 1), 4) AS phone,
           CASE WHEN strpos(customer.phone, 'x') > 0 AND length(customer.phone) - strpos(customer.phone, 'x') > 1
                THEN substring(customer.phone, strpos(customer.phone, 'x') + 1) END AS extension,
           customer.address AS address, customer.card_number AS card_number
    FROM raw WHERE customer.id IS NOT NULL
),
one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, loaded_at
                                     ORDER BY customer_id, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
                                              phone NULLS FIRST, extension NULLS FIRST, address NULLS FIRST,
                                              card_number NULLS FIRST) AS rn
        FROM attrs
    ) WHERE rn = 1
),
marked AS (
    SELECT *, lag({'a': first_name, 'b': last_name, 'c': email, 'd': phone, 'e': extension, 'f': address, 'g': card_number})
                  OVER (PARTITION BY customer_id ORDER BY loaded_at, id) AS prev
    FROM one
),
starts AS (
    SELECT *, prev IS NULL OR prev IS DISTINCT FROM
              {'a': first_name, 'b': last_name, 'c': email, 'd': phone, 'e': extension, 'f': address, 'g': card_number}
              AS is_start
    FROM marked
),
versions AS (
    SELECT customer_id, first_name, last_name, email, phone, extension, address, card_number, loaded_at AS valid_from,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, id) AS INTEGER) AS version
    FROM starts WHERE is_start
)
SELECT customer_id, first_name, last_name, email, phone, extension, address, card_number, version, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM versions
