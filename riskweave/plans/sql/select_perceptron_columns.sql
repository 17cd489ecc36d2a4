SELECT t.TX_ID, t.source_file, t.TX_FRAUD, t.TX_TS, t.TX_AMOUNT,
       t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT, t.TRANSACTION_CASHBACK_AMOUNT, t.CARD_EXPIRY_DATE,
       t.CARD_BRAND, t.TRANSACTION_TYPE, t.TRANSACTION_STATUS, t.FAILURE_CODE,
       t.TRANSACTION_CURRENCY, t.CARD_COUNTRY_CODE, t.IS_RECURRING_TRANSACTION,
       t.CARDHOLDER_AUTH_METHOD
FROM card_transactions t
LEFT JOIN cardholders c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN merchants m ON t.MERCHANT_ID = m.MERCHANT_ID
LEFT JOIN terminals p ON t.TERMINAL_ID = p.TERMINAL_ID
