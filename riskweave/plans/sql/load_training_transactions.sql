SELECT TX_ID,
       CASE WHEN regexp_matches(TX_TS, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d$')
            THEN try_strptime(replace(TX_TS, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS TX_TS,
       * EXCLUDE (TX_ID, TX_TS)
FROM card_transactions
