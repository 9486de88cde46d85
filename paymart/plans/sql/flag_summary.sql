-- uses: feed staging
q AS (
    SELECT dq_flags, CAST(count(*) AS BIGINT) AS row_count
    FROM staged WHERE dq_flags IS NOT NULL GROUP BY dq_flags
)
SELECT * FROM q
