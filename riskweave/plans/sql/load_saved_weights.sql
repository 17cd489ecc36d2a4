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
SELECT snapshot, position, feature, weight FROM w
