SELECT t.*,
       c.* EXCLUDE (CUSTOMER_ID), m.* EXCLUDE (MERCHANT_ID), p.* EXCLUDE (TERMINAL_ID)
FROM scoring_transactions t
LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
