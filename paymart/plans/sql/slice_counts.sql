WITH numbered AS (
    SELECT upper(recipient_state) AS state,
           row_number() OVER (PARTITION BY upper(recipient_state) ORDER BY source_file, feed_line) AS rn
    FROM payment_feed
),
wanted AS (SELECT * FROM (VALUES ('TX'), ('NY')) t(state)),
kept AS (SELECT state, count(*) AS n FROM numbered WHERE rn <= 125000 GROUP BY state)
SELECT w.state,
       CAST((SELECT count(*) FROM payment_feed) AS BIGINT) AS rows_read,
       CAST(coalesce(k.n, 0) AS BIGINT) AS rows_matched
FROM wanted w LEFT JOIN kept k USING (state)
