WITH p AS (
    SELECT TX_FRAUD AS y, CASE WHEN TX_AMOUNT > 95000 THEN 1 ELSE 0 END AS yhat
    FROM card_transactions WHERE TX_FRAUD IS NOT NULL
), c AS (
    SELECT count_if(y = 1 AND yhat = 1) AS tp, count_if(y = 0 AND yhat = 1) AS fp,
           count_if(y = 0 AND yhat = 0) AS tn, count_if(y = 1 AND yhat = 0) AS fn FROM p
)
SELECT tp, fp, tn, fn, 100.0 * (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS hard_label_auc
FROM c
