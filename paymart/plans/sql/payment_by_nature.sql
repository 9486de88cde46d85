-- uses: feed staging model
q AS (
    SELECT nature_of_payment,
           CAST(count(*) AS BIGINT) AS payment_count,
           CAST(round(sum(CAST(payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_payment_amount,
           CAST(sign(CAST(sum(CAST(payment_amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(payment_amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) AS DOUBLE) / 100 AS avg_payment_amount
    FROM payment GROUP BY nature_of_payment
)
SELECT * FROM q ORDER BY total_payment_amount DESC, nature_of_payment ASC NULLS LAST LIMIT 15
