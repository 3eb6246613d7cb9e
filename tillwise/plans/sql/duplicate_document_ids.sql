SELECT id, count(*) AS deliveries, count(DISTINCT batch_file) AS files,
       count(DISTINCT {'date': date, 'store_id': store_id, 'items': items, 'customer': customer}) = 1 AS same_content
FROM purchase_docs GROUP BY id HAVING count(*) > 1
