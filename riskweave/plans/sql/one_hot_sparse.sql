WITH long AS (
    SELECT 'CARD_BRAND' AS column_name, CARD_BRAND AS value FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_TYPE', TRANSACTION_TYPE FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_STATUS', TRANSACTION_STATUS FROM card_transactions
    UNION ALL SELECT 'TRANSACTION_CURRENCY', TRANSACTION_CURRENCY FROM card_transactions
), c AS (SELECT DISTINCT column_name, value FROM long),
r AS (
    SELECT column_name, value,
           CASE WHEN row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) > 1
                THEN column_name || '_' || coalesce(value, 'nan') END AS indicator
    FROM c
)
SELECT t.TX_ID,
       list_filter([b.indicator, ty.indicator, st.indicator, cu.indicator], lambda x: x IS NOT NULL) AS indicators
FROM card_transactions t
LEFT JOIN r b ON b.column_name = 'CARD_BRAND' AND b.value IS NOT DISTINCT FROM t.CARD_BRAND
LEFT JOIN r ty ON ty.column_name = 'TRANSACTION_TYPE' AND ty.value IS NOT DISTINCT FROM t.TRANSACTION_TYPE
LEFT JOIN r st ON st.column_name = 'TRANSACTION_STATUS' AND st.value IS NOT DISTINCT FROM t.TRANSACTION_STATUS
LEFT JOIN r cu ON cu.column_name = 'TRANSACTION_CURRENCY' AND cu.value IS NOT DISTINCT FROM t.TRANSACTION_CURRENCY
