-- uses: feed staging model
q AS (SELECT record_id, recipient_key FROM keyed)
SELECT * FROM q
