WITH l AS (
    SELECT TX_ID, TX_FRAUD FROM card_transactions WHERE TX_FRAUD IS NOT NULL
), cls AS (
    SELECT TX_FRAUD, count(*) AS m, min(TX_ID) AS first_id FROM l GROUP BY TX_FRAUD
), o AS (
    SELECT TX_FRAUD, m, coalesce(sum(m) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
    FROM cls
), sz AS (
    SELECT o.TX_FRAUD, f.fold,
           o.m // 5 + CASE WHEN (((f.fold - o.o) % 5) + 5) % 5 < o.m % 5 THEN 1 ELSE 0 END AS size
    FROM o, range(5) f(fold)
), b AS (
    SELECT TX_FRAUD, fold, sum(size) OVER (PARTITION BY TX_FRAUD ORDER BY fold) - size AS start, size FROM sz
), r AS (
    SELECT TX_ID, TX_FRAUD, row_number() OVER (PARTITION BY TX_FRAUD ORDER BY TX_ID) - 1 AS r FROM l
), a AS (
    SELECT r.TX_ID, r.TX_FRAUD, b.fold::INTEGER AS fold
    FROM r JOIN b ON r.TX_FRAUD = b.TX_FRAUD AND r.r >= b.start AND r.r < b.start + b.size
)
, v AS (SELECT fold, count(*) AS n_rows, count_if(TX_FRAUD = 1) AS n_fraud FROM a GROUP BY fold)
SELECT fold, 'valid' AS role, n_rows, n_fraud FROM v
UNION ALL
SELECT fold, 'train', (SELECT count(*) FROM a) - n_rows, (SELECT count_if(TX_FRAUD = 1) FROM a) - n_fraud FROM v
