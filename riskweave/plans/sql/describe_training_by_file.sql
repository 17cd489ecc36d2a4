WITH long AS (
    UNPIVOT (SELECT source_file, TX_AMOUNT, TRANSACTION_GOODS_AND_SERVICES_AMOUNT,
                    TRANSACTION_CASHBACK_AMOUNT, TX_FRAUD::DOUBLE AS TX_FRAUD
             FROM card_transactions)
    ON TX_AMOUNT, TRANSACTION_GOODS_AND_SERVICES_AMOUNT, TRANSACTION_CASHBACK_AMOUNT, TX_FRAUD
    INTO NAME column_name VALUE value
), files AS (SELECT DISTINCT source_file FROM card_transactions),
cols AS (SELECT * FROM (VALUES ('TX_AMOUNT'), ('TRANSACTION_GOODS_AND_SERVICES_AMOUNT'),
                                ('TRANSACTION_CASHBACK_AMOUNT'), ('TX_FRAUD')) v(column_name)),
clean AS (SELECT source_file, column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long),
s AS (
    SELECT source_file, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM clean GROUP BY source_file, column_name
)
SELECT f.source_file, c.column_name, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM files f CROSS JOIN cols c
LEFT JOIN s ON s.source_file = f.source_file AND s.column_name = c.column_name
