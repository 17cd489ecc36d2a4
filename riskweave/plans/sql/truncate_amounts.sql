SELECT TX_ID, TX_FRAUD,
       trunc(TX_AMOUNT)::BIGINT AS TX_AMOUNT,
       trunc(TRANSACTION_GOODS_AND_SERVICES_AMOUNT)::BIGINT AS TRANSACTION_GOODS_AND_SERVICES_AMOUNT,
       trunc(TRANSACTION_CASHBACK_AMOUNT)::BIGINT AS TRANSACTION_CASHBACK_AMOUNT
FROM card_transactions
