-- uses: feed staging model
q AS (
    SELECT r.primary_specialty, CAST(round(sum(CAST(p.payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_payment_amount
    FROM payment p JOIN recipient_dim r ON r.recipient_id = p.recipient_id
    WHERE r.primary_specialty IS NOT NULL
    GROUP BY r.primary_specialty
    ORDER BY total_payment_amount DESC, primary_specialty ASC NULLS LAST
    LIMIT 10
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_payment_amount DESC, primary_specialty ASC NULLS LAST) AS rnk,
           count(*) OVER () AS n
    FROM q
)
SELECT CAST(n - rnk + 1 AS INTEGER) AS position, substring(primary_specialty, 1, 45) AS label, total_payment_amount
FROM ranked
