-- uses: feed staging model
q AS (SELECT * FROM recipient_dim)
SELECT * FROM q
