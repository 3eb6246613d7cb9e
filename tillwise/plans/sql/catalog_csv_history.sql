WITH records AS (
    SELECT file_name, record_no, list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM catalog_files
),
deliveries AS (
    SELECT file_name, split_part(file_name, '/', 2) AS feed, CAST(split_part(file_name, '/', 3)[:10] AS DATE) AS day,
           row_number() OVER w AS nth, lead(CAST(split_part(file_name, '/', 3)[:10] AS DATE)) OVER w AS next_day
    FROM (SELECT DISTINCT file_name FROM catalog_files)
    WINDOW w AS (PARTITION BY split_part(file_name, '/', 2) ORDER BY file_name)
),
named AS (
    SELECT r.file_name, r.f[list_position(h.f, 'ProductID')] AS product_id, trim(r.f[list_position(h.f, 'Price (INR)')]) AS price,
           coalesce(nullif(r.f[list_position(h.f, 'PrimaryColor')], ''), 'NA') AS colour
    FROM records r JOIN records h ON h.file_name = r.file_name AND h.record_no = 1 WHERE r.record_no > 1
),
listed AS (
    SELECT feed, product_id, nth, any_value(day) AS day, any_value(next_day) AS next_day,
           min(TRY_CAST(price AS DOUBLE)) AS price, min(colour) AS primary_color
    FROM named JOIN deliveries USING (file_name) WHERE product_id <> '' GROUP BY feed, product_id, nth
),
runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY feed, product_id, price, primary_color ORDER BY nth) AS run FROM listed
)
SELECT feed, product_id, min(day) AS valid_from, arg_max({'d': next_day}, nth).d AS valid_to, price, primary_color
FROM runs GROUP BY feed, product_id, price, primary_color, run
