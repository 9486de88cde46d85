WITH ranked AS (
    SELECT value,
           NTILE(100) OVER (ORDER BY value DESC) AS tile,
           SUM(CAST(value AS DECIMAL(38,6))) OVER () AS total_amount
    FROM events WHERE value IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS payments_in_top_1pct,
       CAST(round(sum(CAST(value AS DECIMAL(38,6))), 2) AS DOUBLE) AS top_1pct_amount,
       round(CASE WHEN min(total_amount) = 0 THEN NULL
                  ELSE sum(CAST(value AS DECIMAL(38,6))) * 100.0 / min(total_amount) END, 2)
           AS percent_of_total_amount
FROM ranked WHERE tile = 1
