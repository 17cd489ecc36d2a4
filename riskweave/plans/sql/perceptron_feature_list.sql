WITH long AS (
    SELECT 'CARD_BRAND' AS column_name, 0 AS p, CARD_BRAND AS value FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_TYPE', 1, TRANSACTION_TYPE FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_STATUS', 2, TRANSACTION_STATUS FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_CURRENCY', 3, TRANSACTION_CURRENCY FROM card_transactions
), c AS (SELECT DISTINCT column_name, p, value FROM long),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) AS rank FROM c),
kept AS (SELECT column_name, column_name || '_' || coalesce(value, 'nan') AS feature,
                row_number() OVER (ORDER BY p, rank) AS i FROM r WHERE rank > 1),
slots AS (
    SELECT 0 AS position, 'bias' AS feature, NULL::VARCHAR AS source_column
    UNION ALL SELECT 1, 'TX_AMOUNT', 'TX_AMOUNT'
    UNION ALL SELECT 2, 'TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 'TRANSACTION_GOODS_AND_SERVICES_AMOUNT'
    UNION ALL SELECT 3, 'TRANSACTION_CASHBACK_AMOUNT', 'TRANSACTION_CASHBACK_AMOUNT'
    UNION ALL SELECT 3 + i, feature, column_name FROM kept
)
SELECT position::INTEGER AS position, feature, source_column FROM slots
