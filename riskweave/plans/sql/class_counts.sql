SELECT TX_FRAUD, count(*) AS n
FROM card_transactions
WHERE TX_FRAUD IS NOT NULL
GROUP BY TX_FRAUD
