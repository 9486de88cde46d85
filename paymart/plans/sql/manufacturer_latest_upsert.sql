-- uses: feed_and_refresh staging model
latest AS (
    SELECT
        manufacturer_key AS manufacturer_id,
        coalesce(manufacturer_name, manufacturer_id, 'MISSING-MANUFACTURER') AS manufacturer_name,
        manufacturer_state,
        manufacturer_country
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY manufacturer_key ORDER BY src DESC, source_file DESC, feed_line DESC) = 1
)
SELECT * FROM latest
