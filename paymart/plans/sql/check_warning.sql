-- uses: feed staging
q AS (SELECT CAST(count_if(manufacturer_id IS NULL) AS DOUBLE) AS observed FROM cleaned)
SELECT 'raw' AS layer, 'raw.manufacturer id present' AS check_name, 'warning' AS severity,
       observed, '0' AS expected, observed = 0 AS passed
FROM q
