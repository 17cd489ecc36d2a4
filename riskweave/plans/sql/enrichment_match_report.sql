SELECT 'card_transactions' AS fact_table, 'cardholders' AS dimension, count(*) AS n_rows,
       count_if(f.CUSTOMER_ID IS NULL) AS n_null_key,
       count_if(f.CUSTOMER_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.CUSTOMER_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.CUSTOMER_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM card_transactions f LEFT JOIN (SELECT CUSTOMER_ID, count(*) AS c FROM cardholders WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID) m ON f.CUSTOMER_ID = m.CUSTOMER_ID
UNION ALL
SELECT 'card_transactions' AS fact_table, 'merchants' AS dimension, count(*) AS n_rows,
       count_if(f.MERCHANT_ID IS NULL) AS n_null_key,
       count_if(f.MERCHANT_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.MERCHANT_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.MERCHANT_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM card_transactions f LEFT JOIN (SELECT MERCHANT_ID, count(*) AS c FROM merchants WHERE MERCHANT_ID IS NOT NULL GROUP BY MERCHANT_ID) m ON f.MERCHANT_ID = m.MERCHANT_ID
UNION ALL
SELECT 'card_transactions' AS fact_table, 'terminals' AS dimension, count(*) AS n_rows,
       count_if(f.TERMINAL_ID IS NULL) AS n_null_key,
       count_if(f.TERMINAL_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.TERMINAL_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.TERMINAL_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM card_transactions f LEFT JOIN (SELECT TERMINAL_ID, count(*) AS c FROM terminals WHERE TERMINAL_ID IS NOT NULL GROUP BY TERMINAL_ID) m ON f.TERMINAL_ID = m.TERMINAL_ID
UNION ALL
SELECT 'scoring_transactions' AS fact_table, 'cardholders' AS dimension, count(*) AS n_rows,
       count_if(f.CUSTOMER_ID IS NULL) AS n_null_key,
       count_if(f.CUSTOMER_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.CUSTOMER_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.CUSTOMER_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM scoring_transactions f LEFT JOIN (SELECT CUSTOMER_ID, count(*) AS c FROM cardholders WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID) m ON f.CUSTOMER_ID = m.CUSTOMER_ID
UNION ALL
SELECT 'scoring_transactions' AS fact_table, 'merchants' AS dimension, count(*) AS n_rows,
       count_if(f.MERCHANT_ID IS NULL) AS n_null_key,
       count_if(f.MERCHANT_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.MERCHANT_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.MERCHANT_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM scoring_transactions f LEFT JOIN (SELECT MERCHANT_ID, count(*) AS c FROM merchants WHERE MERCHANT_ID IS NOT NULL GROUP BY MERCHANT_ID) m ON f.MERCHANT_ID = m.MERCHANT_ID
UNION ALL
SELECT 'scoring_transactions' AS fact_table, 'terminals' AS dimension, count(*) AS n_rows,
       count_if(f.TERMINAL_ID IS NULL) AS n_null_key,
       count_if(f.TERMINAL_ID IS NOT NULL AND coalesce(m.c, 0) = 0) AS n_unmatched,
       count_if(f.TERMINAL_ID IS NOT NULL AND m.c = 1) AS n_matched_once,
       count_if(f.TERMINAL_ID IS NOT NULL AND m.c >= 2) AS n_matched_many,
       sum(greatest(coalesce(m.c, 0), 1))::BIGINT AS n_joined_rows
FROM scoring_transactions f LEFT JOIN (SELECT TERMINAL_ID, count(*) AS c FROM terminals WHERE TERMINAL_ID IS NOT NULL GROUP BY TERMINAL_ID) m ON f.TERMINAL_ID = m.TERMINAL_ID
