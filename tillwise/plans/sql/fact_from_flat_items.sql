SELECT * FROM {transactions_fact}
