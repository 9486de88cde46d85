-- uses: feed staging
q AS (SELECT CAST(count_if(record_id IS NULL) AS DOUBLE) AS observed FROM cleaned)
SELECT 'raw' AS layer, 'raw.record_id not null' AS check_name, 'critical' AS severity,
       observed, '0' AS expected, observed = 0 AS passed
FROM q
