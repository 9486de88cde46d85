-- uses: feed staging model
q AS (
    SELECT record_id, amount_invalid, count_invalid, year_invalid
    FROM keyed WHERE amount_invalid OR count_invalid OR year_invalid
)
SELECT * FROM q
