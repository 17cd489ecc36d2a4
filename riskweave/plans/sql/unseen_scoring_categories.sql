WITH tr AS (
    SELECT 'CARD_BRAND' AS column_name, CARD_BRAND AS value FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_TYPE', TRANSACTION_TYPE FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_STATUS', TRANSACTION_STATUS FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_CURRENCY', TRANSACTION_CURRENCY FROM card_transactions
), sc AS (
    SELECT 'CARD_BRAND' AS column_name, CARD_BRAND AS value FROM scoring_transactions
    UNION ALL SELECT 'TRANSACTION_TYPE', TRANSACTION_TYPE FROM scoring_transactions
    UNION ALL SELECT 'TRANSACTION_STATUS', TRANSACTION_STATUS FROM scoring_transactions
    UNION ALL SELECT 'TRANSACTION_CURRENCY', TRANSACTION_CURRENCY FROM scoring_transactions
)
SELECT s.column_name, s.value, count(*) AS n_rows
FROM sc s
WHERE NOT EXISTS (SELECT 1 FROM tr t WHERE t.column_name = s.column_name AND t.value IS NOT DISTINCT FROM s.value)
GROUP BY s.column_name, s.value
