WITH l AS (
    SELECT source_file, TX_ID FROM card_transactions WHERE TX_FRAUD IS NOT NULL
), r AS (
    SELECT source_file, TX_ID,
           row_number() OVER (PARTITION BY source_file ORDER BY md5('1:' || TX_ID), TX_ID) - 1 AS r,
           count(*) OVER (PARTITION BY source_file) AS n
    FROM l
)
SELECT TX_ID, source_file, least(r // (n // 2), 1)::INTEGER AS fold FROM r
