WITH e AS (
    SELECT t.TX_ID, t.TX_FRAUD AS y, t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT,
           t.TRANSACTION_CASHBACK_AMOUNT, m.MCC_CODE::DOUBLE AS MCC_CODE, c.x_customer_id,
           c.y_customer_id, p.x_terminal_id, p.y_terminal__id, m.ANNUAL_TURNOVER_CARD,
           m.AVERAGE_TICKET_SALE_AMOUNT, m.PAYMENT_PERCENTAGE_FACE_TO_FACE,
           m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE
    FROM card_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
    WHERE t.TX_FRAUD IS NOT NULL
), numbered AS (
    SELECT row_number() OVER () AS rid, * FROM e
), cls AS (
    SELECT y, count(*) AS m, min(TX_ID) AS first_id FROM numbered GROUP BY y
), o AS (
    SELECT y, m, coalesce(sum(m) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
    FROM cls
), sz AS (
    SELECT o.y, f.fold, o.m // 5 + CASE WHEN (((f.fold - o.o) % 5) + 5) % 5 < o.m % 5 THEN 1 ELSE 0 END AS size
    FROM o, range(5) f(fold)
), b AS (
    SELECT y, fold, sum(size) OVER (PARTITION BY y ORDER BY fold) - size AS start, size FROM sz
), r AS (
    SELECT rid, y, row_number() OVER (PARTITION BY y ORDER BY TX_ID) - 1 AS r FROM numbered
), folded AS (
    SELECT n.*, b.fold FROM numbered n JOIN r ON r.rid = n.rid
    JOIN b ON b.y = r.y AND r.r >= b.start AND r.r < b.start + b.size
), models AS (SELECT * FROM range(5) t(model)),
tot AS (
    SELECT model, count_if(y = 0)::DOUBLE AS N0, count_if(y = 1)::DOUBLE AS N1
    FROM folded, models WHERE fold <> model GROUP BY model
), pos AS (
    SELECT * FROM (VALUES ('TX_AMOUNT', 0), ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 1),
        ('TRANSACTION_CASHBACK_AMOUNT', 2), ('MCC_CODE', 3), ('x_customer_id', 4), ('y_customer_id', 5),
        ('x_terminal_id', 6), ('y_terminal__id', 7), ('ANNUAL_TURNOVER_CARD', 8),
        ('AVERAGE_TICKET_SALE_AMOUNT', 9), ('PAYMENT_PERCENTAGE_FACE_TO_FACE', 10),
        ('PAYMENT_PERCENTAGE_ECOM', 11), ('DEPOSIT_PERCENTAGE', 12)) v(feature, position)
), long AS (
    FROM folded UNPIVOT (value FOR feature IN (TX_AMOUNT, TRANSACTION_GOODS_AND_SERVICES_AMOUNT,
        TRANSACTION_CASHBACK_AMOUNT, MCC_CODE, x_customer_id, y_customer_id, x_terminal_id, y_terminal__id,
        ANNUAL_TURNOVER_CARD, AVERAGE_TICKET_SALE_AMOUNT, PAYMENT_PERCENTAGE_FACE_TO_FACE,
        PAYMENT_PERCENTAGE_ECOM, DEPOSIT_PERCENTAGE))
), cnt AS (
    SELECT models.model, feature, value, count_if(y = 0) AS c0, count_if(y = 1) AS c1
    FROM long, models
    WHERE fold <> models.model AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY models.model, feature, value
), cum AS (
    SELECT model, feature, value, sum(c0) OVER w AS l0, sum(c1) OVER w AS l1,
           lead(value) OVER (PARTITION BY model, feature ORDER BY value) AS nv
    FROM cnt WINDOW w AS (PARTITION BY model, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
    SELECT cum.model, cum.feature, pos.position, (cum.value + cum.nv) / 2 AS threshold,
           cum.l0, cum.l1, tot.N0 - cum.l0 AS r0, tot.N1 - cum.l1 AS r1, tot.N0, tot.N1
    FROM cum JOIN pos ON pos.feature = cum.feature JOIN tot ON tot.model = cum.model
    WHERE cum.nv IS NOT NULL
), s AS (
    SELECT *, 0.5 * 1.0
              - CASE WHEN l0 / N0 + l1 / N1 > 0 THEN (l0 / N0) * (l1 / N1) / (l0 / N0 + l1 / N1) ELSE 0 END
              - CASE WHEN r0 / N0 + r1 / N1 > 0 THEN (r0 / N0) * (r1 / N1) / (r0 / N0 + r1 / N1) ELSE 0 END AS gain,
           CASE WHEN (l1 / N1) / (l0 / N0 + l1 / N1) > 0.5 THEN 1 ELSE 0 END AS left_class,
           CASE WHEN (r1 / N1) / (r0 / N0 + r1 / N1) > 0.5 THEN 1 ELSE 0 END AS right_class
    FROM g
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY round(gain, 12) DESC, position ASC, threshold ASC) AS rk
        FROM s) WHERE rk = 1
), pred AS (
    SELECT best.model, folded.fold, folded.y,
           CASE WHEN (CASE best.feature
                WHEN 'TX_AMOUNT' THEN folded.TX_AMOUNT
                WHEN 'TRANSACTION_GOODS_AND_SERVICES_AMOUNT' THEN folded.TRANSACTION_GOODS_AND_SERVICES_AMOUNT
                WHEN 'TRANSACTION_CASHBACK_AMOUNT' THEN folded.TRANSACTION_CASHBACK_AMOUNT
                WHEN 'MCC_CODE' THEN folded.MCC_CODE WHEN 'x_customer_id' THEN folded.x_customer_id
                WHEN 'y_customer_id' THEN folded.y_customer_id WHEN 'x_terminal_id' THEN folded.x_terminal_id
                WHEN 'y_terminal__id' THEN folded.y_terminal__id
                WHEN 'ANNUAL_TURNOVER_CARD' THEN folded.ANNUAL_TURNOVER_CARD
                WHEN 'AVERAGE_TICKET_SALE_AMOUNT' THEN folded.AVERAGE_TICKET_SALE_AMOUNT
                WHEN 'PAYMENT_PERCENTAGE_FACE_TO_FACE' THEN folded.PAYMENT_PERCENTAGE_FACE_TO_FACE
                WHEN 'PAYMENT_PERCENTAGE_ECOM' THEN folded.PAYMENT_PERCENTAGE_ECOM
                ELSE folded.DEPOSIT_PERCENTAGE END) <= best.threshold
                THEN best.left_class ELSE best.right_class END AS p
    FROM best, folded
), auc AS (
    SELECT model, fold = model AS is_valid,
           count_if(y = 1 AND p = 1) AS tp, count_if(y = 0 AND p = 1) AS fp,
           count_if(y = 0 AND p = 0) AS tn, count_if(y = 1 AND p = 0) AS fn
    FROM pred GROUP BY model, is_valid
), a AS (
    SELECT model, is_valid,
           CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS v
    FROM auc
)
SELECT best.model::INTEGER AS fold, best.feature, best.threshold,
       max(CASE WHEN NOT a.is_valid THEN a.v END) AS train_auc,
       max(CASE WHEN a.is_valid THEN a.v END) AS valid_auc
FROM best JOIN a ON a.model = best.model
GROUP BY best.model, best.feature, best.threshold
