-- uses: feed staging model
q AS (
    SELECT pp.product_name, pp.product_type,
           CAST(count(DISTINCT pp.record_id) AS BIGINT) AS payment_count,
           CAST(round(sum(CAST(p.payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_associated_amount
    FROM payment_product pp JOIN payment p ON p.record_id = pp.record_id
    WHERE pp.product_name IS NOT NULL
    GROUP BY pp.product_name, pp.product_type
)
SELECT * FROM q
ORDER BY total_associated_amount DESC, product_name ASC NULLS LAST, product_type ASC NULLS LAST
LIMIT 10
