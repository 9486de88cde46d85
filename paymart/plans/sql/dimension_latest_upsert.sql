-- uses: feed_and_refresh staging model
latest AS (
    SELECT
        recipient_key AS recipient_id,
        coalesce(covered_recipient_type, 'Unknown') AS recipient_type,
        covered_recipient_profile_id,
        covered_recipient_npi AS recipient_npi,
        teaching_hospital_id,
        teaching_hospital_ccn,
        CASE WHEN covered_recipient_profile_id IS NOT NULL
             THEN nullif(trim(coalesce(covered_recipient_first_name, '') || ' ' || coalesce(covered_recipient_last_name, '')), '')
             ELSE teaching_hospital_name END AS recipient_name,
        recipient_city,
        recipient_state,
        recipient_zip_code,
        recipient_country,
        covered_recipient_specialty_1 AS primary_specialty
    FROM keyed
    WHERE recipient_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipient_key ORDER BY src DESC, source_file DESC, feed_line DESC) = 1
)
SELECT * FROM latest
