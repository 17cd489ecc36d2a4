WITH c AS (
    SELECT TX_FRAUD, count(*) AS n FROM card_transactions
    WHERE TX_FRAUD IS NOT NULL GROUP BY TX_FRAUD
)
SELECT TX_FRAUD, n, (sum(n) OVER ())::DOUBLE / ((count(*) OVER ()) * n) AS weight FROM c
