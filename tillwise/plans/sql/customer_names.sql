SELECT DISTINCT seq, split_part(name, ' ', 1) AS first_name, split_part(name, ' ', 2) AS last_name
FROM shopper_records
