WITH e AS (
    SELECT t.TX_FRAUD AS y, t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
           m.MCC_CODE::DOUBLE AS MCC_CODE, c.x_customer_id, c.y_customer_id, p.x_terminal_id, p.y_terminal__id,
           m.ANNUAL_TURNOVER_CARD, m.AVERAGE_TICKET_SALE_AMOUNT, m.PAYMENT_PERCENTAGE_FACE_TO_FACE,
           m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE
    FROM card_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
    WHERE t.TX_FRAUD IS NOT NULL
), tot AS (
    SELECT count_if(y = 0)::DOUBLE AS N0, count_if(y = 1)::DOUBLE AS N1 FROM e
), pos AS (
    SELECT * FROM (VALUES ('TX_AMOUNT', 0), ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 1),
        ('TRANSACTION_CASHBACK_AMOUNT', 2), ('MCC_CODE', 3), ('x_customer_id', 4), ('y_customer_id', 5),
        ('x_terminal_id', 6), ('y_terminal__id', 7), ('ANNUAL_TURNOVER_CARD', 8),
        ('AVERAGE_TICKET_SALE_AMOUNT', 9), ('PAYMENT_PERCENTAGE_FACE_TO_FACE', 10),
        ('PAYMENT_PERCENTAGE_ECOM', 11), ('DEPOSIT_PERCENTAGE', 12)) v(feature, position)
), long AS (
    FROM e UNPIVOT (value FOR feature IN (TX_AMOUNT, TRANSACTION_GOODS_AND_SERVICES_AMOUNT,
        TRANSACTION_CASHBACK_AMOUNT, MCC_CODE, x_customer_id, y_customer_id, x_terminal_id, y_terminal__id,
        ANNUAL_TURNOVER_CARD, AVERAGE_TICKET_SALE_AMOUNT, PAYMENT_PERCENTAGE_FACE_TO_FACE,
        PAYMENT_PERCENTAGE_ECOM, DEPOSIT_PERCENTAGE))
), c AS (
    SELECT feature, value, count_if(y = 0) AS c0, count_if(y = 1) AS c1
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature, value
), r AS (
    SELECT feature, value,
           sum(c0) OVER w AS l0, sum(c1) OVER w AS l1,
           lead(value) OVER (PARTITION BY feature ORDER BY value) AS nv
    FROM c WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
    SELECT r.feature, pos.position, (r.value + r.nv) / 2 AS threshold, r.l0, r.l1,
           tot.N0 - r.l0 AS r0, tot.N1 - r.l1 AS r1, tot.N0, tot.N1
    FROM r JOIN pos ON pos.feature = r.feature, tot
    WHERE r.nv IS NOT NULL
), s AS (
    SELECT *, (N0 / N0) * (N1 / N1) / ((N0 / N0) + (N1 / N1))
              - CASE WHEN l0 / N0 + l1 / N1 > 0 THEN (l0 / N0) * (l1 / N1) / (l0 / N0 + l1 / N1) ELSE 0 END
              - CASE WHEN r0 / N0 + r1 / N1 > 0 THEN (r0 / N0) * (r1 / N1) / (r0 / N0 + r1 / N1) ELSE 0 END AS gain,
           (l1 / N1) / (l0 / N0 + l1 / N1) AS p_fraud_left, (r1 / N1) / (r0 / N0 + r1 / N1) AS p_fraud_right
    FROM g
), best AS (
    SELECT feature, position::INTEGER AS position, threshold, gain, l0::BIGINT AS n0_left, l1::BIGINT AS n1_left,
           r0::BIGINT AS n0_right, r1::BIGINT AS n1_right, p_fraud_left, p_fraud_right
    FROM s ORDER BY round(gain, 12) DESC, position ASC, threshold ASC LIMIT 1
)
SELECT * FROM best
