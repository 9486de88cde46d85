-- uses: feed staging
q AS (
    SELECT
        (SELECT count(*) FROM payment_feed) AS rows_read,
        (SELECT count(*) FROM usable) AS offered,
        (SELECT count(DISTINCT record_id) FROM usable) AS inserted
)
SELECT
    CAST(rows_read AS BIGINT) AS rows_read,
    CAST(offered AS BIGINT) AS offered,
    CAST(rows_read - offered AS BIGINT) AS skipped,
    CAST(inserted AS BIGINT) AS inserted
FROM q
