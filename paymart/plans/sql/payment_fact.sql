-- uses: feed staging model
q AS (SELECT * FROM payment)
SELECT * FROM q
