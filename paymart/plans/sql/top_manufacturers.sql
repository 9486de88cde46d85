-- uses: feed staging model
q AS (
    SELECT m.manufacturer_name,
           CAST(count(*) AS BIGINT) AS payment_count,
           CAST(round(sum(CAST(p.payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_payment_amount,
           CAST(sign(CAST(sum(CAST(p.payment_amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(p.payment_amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) AS DOUBLE) / 100 AS avg_payment_amount
    FROM payment p JOIN manufacturer_dim m ON m.manufacturer_id = p.manufacturer_id
    GROUP BY m.manufacturer_name
)
SELECT * FROM q ORDER BY total_payment_amount DESC, manufacturer_name ASC NULLS LAST LIMIT 10
