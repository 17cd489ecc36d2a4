SELECT m.MCC_CODE, count(*) AS n_rows, count_if(t.TX_FRAUD = 1) AS n_fraud,
       count_if(t.TX_FRAUD = 1)::DOUBLE / count(*) AS fraud_rate
FROM card_transactions t LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
WHERE t.TX_FRAUD IS NOT NULL
GROUP BY m.MCC_CODE
