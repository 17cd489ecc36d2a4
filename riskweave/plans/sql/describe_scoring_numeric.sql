WITH e AS (
    SELECT t.CUSTOMER_ID, t.TERMINAL_ID, t.MERCHANT_ID, t.TX_AMOUNT,
           t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
           c.x_customer_id, c.y_customer_id, m.MCC_CODE, m.ANNUAL_TURNOVER_CARD, m.ANNUAL_TURNOVER,
           m.AVERAGE_TICKET_SALE_AMOUNT, m.PAYMENT_PERCENTAGE_FACE_TO_FACE, m.PAYMENT_PERCENTAGE_ECOM,
           m.PAYMENT_PERCENTAGE_MOTO, m.DEPOSIT_PERCENTAGE, p.x_terminal_id, p.y_terminal__id
    FROM scoring_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
), cols AS (
    SELECT * FROM (VALUES
        ('CUSTOMER_ID', 0), ('TERMINAL_ID', 1), ('MERCHANT_ID', 2), ('TX_AMOUNT', 3),
        ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 4), ('TRANSACTION_CASHBACK_AMOUNT', 5),
        ('x_customer_id', 6), ('y_customer_id', 7), ('MCC_CODE', 8), ('ANNUAL_TURNOVER_CARD', 9),
        ('ANNUAL_TURNOVER', 10), ('AVERAGE_TICKET_SALE_AMOUNT', 11),
        ('PAYMENT_PERCENTAGE_FACE_TO_FACE', 12), ('PAYMENT_PERCENTAGE_ECOM', 13),
        ('PAYMENT_PERCENTAGE_MOTO', 14), ('DEPOSIT_PERCENTAGE', 15), ('x_terminal_id', 16),
        ('y_terminal__id', 17)) v(column_name, position)
), long AS (
    UNPIVOT (SELECT * REPLACE (CUSTOMER_ID::DOUBLE AS CUSTOMER_ID, TERMINAL_ID::DOUBLE AS TERMINAL_ID,
                               MERCHANT_ID::DOUBLE AS MERCHANT_ID, MCC_CODE::DOUBLE AS MCC_CODE) FROM e)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), clean AS (
    SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long
), s AS (
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM clean GROUP BY column_name
)
SELECT cols.column_name, cols.position::INTEGER AS position, coalesce(s.n, 0) AS n, s.mean, s.std,
       s.min, s.p25, s.p50, s.p75, s.max
FROM cols LEFT JOIN s ON cols.column_name = s.column_name
