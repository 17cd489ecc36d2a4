WITH ids AS (
    SELECT 0 AS place, CUSTOMER_ID AS id FROM card_transactions
    UNION SELECT 1, TERMINAL_ID FROM card_transactions
    UNION SELECT 2, MERCHANT_ID FROM card_transactions
), kept AS (
    SELECT place, id FROM ids
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY id NULLS LAST) > 1
), slots AS (
    SELECT place, id, row_number() OVER (ORDER BY place, id NULLS LAST) - 1 AS slot FROM kept
)
SELECT TX_ID, list_filter([c.slot, t.slot, m.slot], lambda x: x IS NOT NULL) AS slots
FROM card_transactions AS f
LEFT JOIN slots AS c ON c.place = 0 AND c.id IS NOT DISTINCT FROM f.CUSTOMER_ID
LEFT JOIN slots AS t ON t.place = 1 AND t.id IS NOT DISTINCT FROM f.TERMINAL_ID
LEFT JOIN slots AS m ON m.place = 2 AND m.id IS NOT DISTINCT FROM f.MERCHANT_ID
