WITH r AS (
    SELECT MERCHANT_ID, count(*) AS n_rows, count_if(TX_FRAUD = 1) AS n_fraud
    FROM card_transactions WHERE TX_FRAUD IS NOT NULL GROUP BY MERCHANT_ID
), k AS (
    SELECT *, row_number() OVER (ORDER BY n_fraud DESC, MERCHANT_ID ASC) AS rank FROM r
)
SELECT k.rank::INTEGER AS rank, k.MERCHANT_ID, m.LEGAL_NAME, k.n_rows, k.n_fraud,
       k.n_fraud::DOUBLE / k.n_rows AS fraud_rate
FROM k LEFT JOIN merchants m ON k.MERCHANT_ID = m.MERCHANT_ID
WHERE k.rank <= 20
