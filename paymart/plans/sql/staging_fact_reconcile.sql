-- uses: feed staging model
q AS (
    SELECT (SELECT count(*) FROM staged) AS s, (SELECT count(*) FROM payment) AS f
)
SELECT CAST(s AS BIGINT) AS staging_rows, CAST(f AS BIGINT) AS fact_rows,
       CAST(s - f AS BIGINT) AS difference, s = f AS passed
FROM q
