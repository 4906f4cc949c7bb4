-- Per application row: weighted external score and statistics over the present scores.
WITH apps AS (
    SELECT SK_ID_CURR, 1 AS type, EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3 FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, 0 AS type, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test
),
vals AS (
    SELECT *, list_sort(list_filter([e1, e2, e3], lambda x: x IS NOT NULL)) AS v FROM apps
)
SELECT SK_ID_CURR, type,
       e1 * 2 + e2 * 3 + e4 AS external_sources_weighted,
       CASE WHEN len(v) > 0 THEN v[1] END AS external_sources_min,
       CASE WHEN len(v) > 0 THEN v[len(v)] END AS external_sources_max,
       coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0) AS external_sources_sum,
       CASE WHEN len(v) > 0 THEN (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0)) / len(v) END AS external_sources_mean,
       CASE WHEN len(v) = 3 THEN v[2] WHEN len(v) = 2 THEN (v[1] + v[2]) / 2 WHEN len(v) = 1 THEN v[1] END
           AS external_sources_nanmedian
FROM (SELECT *, e3 * 4 AS e4 FROM vals)
