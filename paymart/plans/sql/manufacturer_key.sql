-- uses: feed staging model
q AS (SELECT record_id, manufacturer_key FROM keyed)
SELECT * FROM q
