-- uses: feed staging model
q AS (
    SELECT r.primary_specialty,
           CAST(count(*) AS BIGINT) AS payment_count,
           CAST(round(sum(CAST(p.payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_payment_amount
    FROM payment p JOIN recipient_dim r ON r.recipient_id = p.recipient_id
    WHERE r.primary_specialty IS NOT NULL
    GROUP BY r.primary_specialty
)
SELECT * FROM q ORDER BY total_payment_amount DESC, primary_specialty ASC NULLS LAST LIMIT 10
