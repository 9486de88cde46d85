-- uses: feed staging model
ranked AS (
    SELECT payment_amount,
           NTILE(100) OVER (ORDER BY payment_amount DESC) AS tile,
           SUM(CAST(payment_amount AS DECIMAL(38,6))) OVER () AS total_amount
    FROM payment
)
SELECT CAST(count(*) AS BIGINT) AS payments_in_top_1pct,
       CAST(round(sum(CAST(payment_amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS top_1pct_amount,
       round(CASE WHEN min(total_amount) = 0 THEN NULL
                  ELSE sum(CAST(payment_amount AS DECIMAL(38,6))) * 100.0 / min(total_amount) END, 2)
           AS percent_of_total_amount
FROM ranked WHERE tile = 1
