WITH long AS (
    SELECT source_file, 'CARD_BRAND' AS column_name, CARD_BRAND AS value FROM card_transactions
    UNION ALL SELECT source_file, 'TRANSACTION_TYPE', TRANSACTION_TYPE FROM card_transactions
    UNION ALL SELECT source_file, 'TRANSACTION_STATUS', TRANSACTION_STATUS FROM card_transactions
    UNION ALL SELECT source_file, 'TRANSACTION_CURRENCY', TRANSACTION_CURRENCY FROM card_transactions
), c AS (SELECT source_file, column_name, value, count(*) AS n_rows FROM long GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY source_file, column_name ORDER BY value ASC NULLS LAST))::INTEGER AS rank FROM c)
SELECT source_file, column_name, value, rank, rank = 1 AS dropped,
       CASE WHEN rank > 1 THEN column_name || '_' || coalesce(value, 'nan') END AS indicator, n_rows
FROM r
