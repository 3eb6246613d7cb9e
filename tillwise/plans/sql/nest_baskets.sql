WITH lines AS (SELECT DISTINCT seq, date, pos, product_id FROM order_lines)
SELECT seq, min(date) AS date, CAST(count(*) AS INTEGER) AS n_items,
       list({'pos': pos, 'product_id': product_id} ORDER BY pos, product_id) AS items
FROM lines GROUP BY seq
