WITH v AS (
SELECT snapshot, max(saved_at) AS saved_at, count(*) AS n_weights,
       count_if(weight IS NULL) AS n_missing,
       count_if(weight IS NOT NULL AND (isnan(weight) OR isinf(weight))) AS n_non_finite,
       count_if(feature IS NULL) AS n_unnamed,
       max(CASE WHEN NOT isnan(weight) AND NOT isinf(weight) THEN abs(weight) END) AS max_abs_weight,
       NOT coalesce(min(position) = 0 AND max(position) = count(*) - 1
                    AND count(DISTINCT position) = count(*), false) AS has_gaps,
       count_if(weight IS NULL) = 0 AND count_if(weight IS NOT NULL AND (isnan(weight) OR isinf(weight))) = 0
       AND count_if(feature IS NULL) = 0
       AND coalesce(min(position) = 0 AND max(position) = count(*) - 1 AND count(DISTINCT position) = count(*), false)
       AND count_if(position = 0 AND feature = 'bias') > 0 AS usable
FROM saved_weights GROUP BY snapshot
), best AS (
    SELECT snapshot FROM v WHERE usable ORDER BY saved_at DESC, snapshot DESC LIMIT 1
), w AS (
    SELECT s.snapshot, s.position, s.feature, s.weight FROM saved_weights s JOIN best USING (snapshot)
)
, t AS (SELECT row_number() OVER () AS rid, * FROM scoring_transactions),
b AS (SELECT coalesce((SELECT weight FROM w WHERE position = 0), 0.0) AS bias),
terms AS (
    SELECT t.rid, sum(coalesce(CASE
            WHEN w.feature IN ('TX_AMOUNT', 'TRANSACTION_GOODS_AND_SERVICES_AMOUNT', 'TRANSACTION_CASHBACK_AMOUNT')
                THEN w.weight * CASE w.feature WHEN 'TX_AMOUNT' THEN trunc(t.TX_AMOUNT)
                                              WHEN 'TRANSACTION_GOODS_AND_SERVICES_AMOUNT' THEN trunc(t.TRANSACTION_GOODS_AND_SERVICES_AMOUNT)
                                              ELSE trunc(t.TRANSACTION_CASHBACK_AMOUNT) END
            WHEN starts_with(w.feature, 'CARD_BRAND_') THEN w.weight * CASE WHEN substr(w.feature, 12) = 'nan'
                THEN (t.CARD_BRAND IS NULL)::INT ELSE coalesce(t.CARD_BRAND = substr(w.feature, 12), false)::INT END
            WHEN starts_with(w.feature, 'TRANSACTION_TYPE_') THEN w.weight * CASE WHEN substr(w.feature, 18) = 'nan'
                THEN (t.TRANSACTION_TYPE IS NULL)::INT ELSE coalesce(t.TRANSACTION_TYPE = substr(w.feature, 18), false)::INT END
            WHEN starts_with(w.feature, 'TRANSACTION_STATUS_') THEN w.weight * CASE WHEN substr(w.feature, 20) = 'nan'
                THEN (t.TRANSACTION_STATUS IS NULL)::INT ELSE coalesce(t.TRANSACTION_STATUS = substr(w.feature, 20), false)::INT END
            WHEN starts_with(w.feature, 'TRANSACTION_CURRENCY_') THEN w.weight * CASE WHEN substr(w.feature, 22) = 'nan'
                THEN (t.TRANSACTION_CURRENCY IS NULL)::INT ELSE coalesce(t.TRANSACTION_CURRENCY = substr(w.feature, 22), false)::INT END
        END, 0.0)) AS s
    FROM t JOIN w ON w.position > 0
    GROUP BY t.rid
), a AS (
    SELECT t.TX_ID, (SELECT bias FROM b) + coalesce(terms.s, 0.0) AS activation
    FROM t LEFT JOIN terms ON terms.rid = t.rid
)
SELECT TX_ID, activation, CASE WHEN activation >= 0 THEN 1 ELSE 0 END AS prediction FROM a
