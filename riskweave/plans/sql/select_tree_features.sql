SELECT t.TX_ID, t.TX_AMOUNT, t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT,
       m.MCC_CODE, c.x_customer_id, c.y_customer_id, p.x_terminal_id, p.y_terminal__id,
       m.ANNUAL_TURNOVER_CARD, m.AVERAGE_TICKET_SALE_AMOUNT, m.PAYMENT_PERCENTAGE_FACE_TO_FACE,
       m.PAYMENT_PERCENTAGE_ECOM, m.DEPOSIT_PERCENTAGE, t.TX_FRAUD
FROM card_transactions t
LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
