WITH t AS (
    SELECT TX_FRAUD,
           CASE WHEN regexp_matches(TX_TS, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                THEN hour(try_strptime(replace(TX_TS, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS hour
    FROM card_transactions WHERE TX_FRAUD IS NOT NULL
)
SELECT hour::INTEGER AS hour, count(*) AS n_rows, count_if(TX_FRAUD = 1) AS n_fraud,
       count_if(TX_FRAUD = 1)::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY hour
