-- Training range and null share of each tree feature against the scoring rows.
WITH train AS (
    SELECT t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
           m.MCC_CODE::DOUBLE AS MCC_CODE, c.x_customer_id, c.y_customer_id, p.x_terminal_id,
           p.y_terminal__id, m.ANNUAL_TURNOVER_CARD, m.AVERAGE_TICKET_SALE_AMOUNT,
           m.PAYMENT_PERCENTAGE_FACE_TO_FACE, m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE
    FROM card_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
    WHERE t.TX_FRAUD IS NOT NULL
), score AS (
    SELECT t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
           m.MCC_CODE::DOUBLE AS MCC_CODE, c.x_customer_id, c.y_customer_id, p.x_terminal_id,
           p.y_terminal__id, m.ANNUAL_TURNOVER_CARD, m.AVERAGE_TICKET_SALE_AMOUNT,
           m.PAYMENT_PERCENTAGE_FACE_TO_FACE, m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE
    FROM scoring_transactions t
    LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
    LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
    LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
), a AS (
    SELECT feature, min(value) AS lo, max(value) AS hi, 1 - count(value) / count(*) AS nulls
    FROM train UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))) GROUP BY feature
), b AS (
    SELECT s.feature, count(*) AS n_rows, 1 - count(value) / count(*) AS nulls,
           count(*) FILTER (value < lo OR value > hi OR (value IS NOT NULL AND lo IS NULL)) AS n_outside
    FROM (SELECT * FROM score UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))) s
    JOIN a USING (feature) GROUP BY s.feature
)
SELECT feature, lo AS train_min, hi AS train_max, n_rows, n_outside,
       n_outside / n_rows AS outside_share, a.nulls AS train_null_share,
       b.nulls AS scoring_null_share, b.nulls - a.nulls AS null_share_change
FROM a JOIN b USING (feature)
