WITH e AS (
    SELECT t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
           m.MCC_CODE::DOUBLE AS MCC_CODE, c.x_customer_id, c.y_customer_id, p.x_terminal_id, p.y_terminal__id,
           m.ANNUAL_TURNOVER_CARD, m.AVERAGE_TICKET_SALE_AMOUNT, m.PAYMENT_PERCENTAGE_FACE_TO_FACE,
           m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE
    FROM card_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
    WHERE t.TX_FRAUD IS NOT NULL
), cols AS (
    SELECT * FROM (VALUES ('TX_AMOUNT'), ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT'),
        ('TRANSACTION_CASHBACK_AMOUNT'), ('MCC_CODE'), ('x_customer_id'), ('y_customer_id'),
        ('x_terminal_id'), ('y_terminal__id'), ('ANNUAL_TURNOVER_CARD'),
        ('AVERAGE_TICKET_SALE_AMOUNT'), ('PAYMENT_PERCENTAGE_FACE_TO_FACE'),
        ('PAYMENT_PERCENTAGE_ECOM'), ('DEPOSIT_PERCENTAGE')) v(feature)
), long AS (
    UNPIVOT e ON COLUMNS(*) INTO NAME feature VALUE value
), s AS (
    SELECT feature, count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature
)
SELECT cols.feature, coalesce(s.n_distinct, 0) AS n_distinct,
       greatest(coalesce(s.n_distinct, 0) - 1, 0) AS n_thresholds, s.min_value, s.max_value
FROM cols LEFT JOIN s ON s.feature = cols.feature
