SELECT DISTINCT seq, customer_key, replace(address, chr(10), ', ') AS address_line
FROM shopper_records
WHERE (contains(address, 'Québec') OR contains(address, 'QC'))
  AND NOT contains(address, 'Suite') AND NOT contains(address, 'Apt.')
