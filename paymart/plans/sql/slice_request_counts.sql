WITH req AS (
    SELECT request_id, max_records,
           list_distinct(list_transform(list_filter(states, lambda s: s IS NOT NULL), lambda s: upper(s))) AS wanted
    FROM slice_requests
),
assessed AS (
    SELECT *, coalesce(len(wanted), 0) AS n,
           coalesce(len(wanted), 0) > 0 AND max_records IS NOT NULL AND max_records >= 0 AS accepted
    FROM req
),
accepted_states AS (
    SELECT request_id, greatest(1, max_records // n) AS quota, unnest(wanted) AS state
    FROM assessed WHERE accepted
),
numbered AS (
    SELECT upper(recipient_state) AS state,
           row_number() OVER (PARTITION BY upper(recipient_state) ORDER BY source_file, feed_line) AS rn
    FROM payment_feed
)
SELECT a.request_id, a.state,
       CAST((SELECT count(*) FROM numbered n WHERE n.state = a.state AND n.rn <= a.quota) AS BIGINT) AS rows_matched,
       true AS accepted
FROM accepted_states a
UNION ALL
SELECT request_id, NULL AS state, NULL AS rows_matched, false AS accepted FROM assessed WHERE NOT accepted
