WITH long AS (
    SELECT 'CARD_BRAND' AS column_name, 0 AS p, CARD_BRAND AS value FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_TYPE', 1, TRANSACTION_TYPE FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_STATUS', 2, TRANSACTION_STATUS FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_CURRENCY', 3, TRANSACTION_CURRENCY FROM card_transactions
), c AS (SELECT column_name, value, count(*) AS n_rows FROM long GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST))::INTEGER AS rank FROM c)
SELECT column_name, value, rank, rank = 1 AS dropped,
       CASE WHEN rank > 1 THEN column_name || '_' || coalesce(value, 'nan') END AS indicator, n_rows
FROM r
