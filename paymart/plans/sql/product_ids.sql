-- uses: feed staging model
q AS (SELECT payment_product_id, record_id, product_number FROM payment_product)
SELECT * FROM q
