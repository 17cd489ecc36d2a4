WITH a AS (
    SELECT 'cardholders' AS dimension, CUSTOMER_ID AS k, (SELECT count(*) FROM cardholders) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM cardholders)) AS n_whole
    FROM cardholders
)
SELECT 'cardholders' AS dimension, count(*) AS n_rows, count_if(CUSTOMER_ID IS NULL) AS n_null_keys,
       count(DISTINCT CUSTOMER_ID) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT CUSTOMER_ID FROM cardholders WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS n_repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cardholders)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT CUSTOMER_ID FROM (SELECT DISTINCT * FROM cardholders) WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS n_conflicting_keys
FROM cardholders
UNION ALL
SELECT 'merchants', count(*), count_if(MERCHANT_ID IS NULL), count(DISTINCT MERCHANT_ID),
       (SELECT count(*) FROM (SELECT MERCHANT_ID FROM merchants WHERE MERCHANT_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)),
       (SELECT count(*) FROM (SELECT MERCHANT_ID FROM (SELECT DISTINCT * FROM merchants) WHERE MERCHANT_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
FROM merchants
UNION ALL
SELECT 'terminals', count(*), count_if(TERMINAL_ID IS NULL), count(DISTINCT TERMINAL_ID),
       (SELECT count(*) FROM (SELECT TERMINAL_ID FROM terminals WHERE TERMINAL_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM terminals)),
       (SELECT count(*) FROM (SELECT TERMINAL_ID FROM (SELECT DISTINCT * FROM terminals) WHERE TERMINAL_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
FROM terminals
