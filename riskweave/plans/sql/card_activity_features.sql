WITH facts AS (
    SELECT DISTINCT 'card_transactions' AS fact_table, TX_ID, CUSTOMER_ID, TX_TS, TX_AMOUNT
    FROM card_transactions
    UNION ALL
    SELECT DISTINCT 'scoring_transactions', TX_ID, CUSTOMER_ID, TX_TS, TX_AMOUNT
    FROM scoring_transactions
), timed AS (
    SELECT * EXCLUDE (TX_AMOUNT), CASE WHEN NOT isnan(TX_AMOUNT) THEN TX_AMOUNT END AS amount,
           CASE WHEN regexp_full_match(TX_TS, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d')
                THEN epoch(try_strptime(replace(TX_TS, 'T', ' '), '%Y-%m-%d %H:%M:%S'))::BIGINT
           END AS at
    FROM facts
)
SELECT a.fact_table, a.TX_ID,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) FILTER (a.at - b.at <= 86400) END AS n_1d,
       CASE WHEN a.at IS NOT NULL THEN
           round(coalesce(sum(b.amount) FILTER (a.at - b.at <= 86400), 0), 2) END AS amount_1d,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) FILTER (a.at - b.at <= 604800) END AS n_7d,
       CASE WHEN a.at IS NOT NULL THEN
           round(coalesce(sum(b.amount) FILTER (a.at - b.at <= 604800), 0), 2) END AS amount_7d,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) FILTER (a.at - b.at <= 2592000) END AS n_30d,
       CASE WHEN a.at IS NOT NULL THEN
           round(coalesce(sum(b.amount) FILTER (a.at - b.at <= 2592000), 0), 2) END AS amount_30d,
       min(a.at - b.at) AS seconds_since_last
FROM timed AS a
LEFT JOIN timed AS b ON a.CUSTOMER_ID = b.CUSTOMER_ID AND b.at < a.at
GROUP BY a.fact_table, a.TX_ID, a.at
