-- uses: feed staging model
q AS (SELECT * FROM manufacturer_dim)
SELECT * FROM q
