WITH l AS (
    SELECT TX_ID, TX_FRAUD, TX_AMOUNT FROM card_transactions WHERE TX_FRAUD IS NOT NULL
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
    SELECT TX_ID, TX_FRAUD, TX_AMOUNT, row_number() OVER (PARTITION BY TX_FRAUD ORDER BY TX_ID) - 1 AS r FROM l
), a AS (
    SELECT r.TX_ID, r.TX_FRAUD, r.TX_AMOUNT, b.fold::INTEGER AS fold
    FROM r JOIN b ON r.TX_FRAUD = b.TX_FRAUD AND r.r >= b.start AND r.r < b.start + b.size
)
, pf AS (
    SELECT fold, count_if(TX_FRAUD = 1 AND TX_AMOUNT > 95000) AS tp, count_if(TX_FRAUD = 0 AND TX_AMOUNT > 95000) AS fp,
           count_if(TX_FRAUD = 0 AND NOT coalesce(TX_AMOUNT > 95000, false)) AS tn,
           count_if(TX_FRAUD = 1 AND NOT coalesce(TX_AMOUNT > 95000, false)) AS fn
    FROM a GROUP BY fold
), t AS (SELECT sum(tp) AS tp, sum(fp) AS fp, sum(tn) AS tn, sum(fn) AS fn FROM pf),
s AS (
    SELECT CASE WHEN (t.tp - pf.tp) + (t.fn - pf.fn) > 0 AND (t.tn - pf.tn) + (t.fp - pf.fp) > 0
                THEN ((t.tp - pf.tp)::DOUBLE / ((t.tp - pf.tp) + (t.fn - pf.fn)) + (t.tn - pf.tn)::DOUBLE / ((t.tn - pf.tn) + (t.fp - pf.fp))) / 2 END AS train_auc,
           CASE WHEN pf.tp + pf.fn > 0 AND pf.tn + pf.fp > 0
                THEN (pf.tp::DOUBLE / (pf.tp + pf.fn) + pf.tn::DOUBLE / (pf.tn + pf.fp)) / 2 END AS valid_auc
    FROM pf, t
)
SELECT avg(train_auc) AS mean_train_auc, avg(valid_auc) AS mean_valid_auc,
       avg(train_auc) - avg(valid_auc) AS gap, 5 AS n_folds FROM s
