SELECT id, date, CAST(store_id AS INTEGER) AS store_id, items, customer FROM purchase_docs
