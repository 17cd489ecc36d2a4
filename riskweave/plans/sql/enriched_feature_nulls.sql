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
    SELECT * FROM (VALUES ('TX_AMOUNT', 0), ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 1),
        ('TRANSACTION_CASHBACK_AMOUNT', 2), ('MCC_CODE', 3), ('x_customer_id', 4), ('y_customer_id', 5),
        ('x_terminal_id', 6), ('y_terminal__id', 7), ('ANNUAL_TURNOVER_CARD', 8),
        ('AVERAGE_TICKET_SALE_AMOUNT', 9), ('PAYMENT_PERCENTAGE_FACE_TO_FACE', 10),
        ('PAYMENT_PERCENTAGE_ECOM', 11), ('DEPOSIT_PERCENTAGE', 12)) v(feature, position)
), long AS (
    FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (
        TX_AMOUNT, TRANSACTION_GOODS_AND_SERVICES_AMOUNT, TRANSACTION_CASHBACK_AMOUNT, MCC_CODE,
        x_customer_id, y_customer_id, x_terminal_id, y_terminal__id, ANNUAL_TURNOVER_CARD,
        AVERAGE_TICKET_SALE_AMOUNT, PAYMENT_PERCENTAGE_FACE_TO_FACE, PAYMENT_PERCENTAGE_ECOM,
        DEPOSIT_PERCENTAGE))
)
SELECT cols.feature, cols.position::INTEGER AS position, count(*) AS n_rows,
       count_if(value IS NULL OR isnan(value)) AS n_null,
       count_if(value IS NULL OR isnan(value))::DOUBLE / count(*) AS null_share
FROM cols JOIN long ON long.feature = cols.feature
GROUP BY cols.feature, cols.position
