SELECT CARD_BRAND, count(*) AS n_rows, count_if(TX_FRAUD = 1) AS n_fraud,
       count_if(TX_FRAUD = 1)::DOUBLE / count(*) AS fraud_rate
FROM card_transactions WHERE TX_FRAUD IS NOT NULL
GROUP BY CARD_BRAND
