-- uses: feed staging
q AS (
    SELECT source_file, feed_line, record_id, dq_flags FROM usable
)
SELECT * FROM q
