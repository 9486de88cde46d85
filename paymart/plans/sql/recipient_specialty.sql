-- uses: feed staging model
firsts AS (
    SELECT recipient_key, covered_recipient_specialty_1, covered_recipient_specialty_2
    FROM keyed WHERE recipient_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipient_key ORDER BY source_file, feed_line) = 1
)
SELECT recipient_key AS recipient_id, CAST(1 AS INTEGER) AS specialty_number, covered_recipient_specialty_1 AS specialty
FROM firsts WHERE covered_recipient_specialty_1 IS NOT NULL
UNION ALL
SELECT recipient_key, CAST(2 AS INTEGER), covered_recipient_specialty_2
FROM firsts WHERE covered_recipient_specialty_2 IS NOT NULL
