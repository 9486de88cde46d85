-- uses: feed staging
repeated AS (
    SELECT record_id FROM cleaned WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
),
q AS (SELECT CAST(count(*) AS DOUBLE) AS observed FROM repeated)
SELECT 'raw' AS layer, 'raw.record_id unique' AS check_name, 'critical' AS severity,
       observed, '0' AS expected, observed = 0 AS passed
FROM q
