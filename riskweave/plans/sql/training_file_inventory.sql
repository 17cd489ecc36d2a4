WITH f AS (
    SELECT source_file, count(*) AS n_rows, count(TX_FRAUD) AS n_labelled, count_if(TX_FRAUD = 1) AS n_fraud
    FROM card_transactions WHERE starts_with(source_file, 'transactions_train') GROUP BY source_file
)
SELECT *, (row_number() OVER (ORDER BY source_file))::INTEGER AS file_order FROM f
