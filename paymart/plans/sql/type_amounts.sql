-- uses: feed staging
q AS (
    SELECT f.source_file, f.feed_line, f.total_amount_of_payment_usdollars, n.amount
    FROM payment_feed f
    JOIN (SELECT DISTINCT source_file, feed_line, amount_text, amount FROM numbers) n
      ON n.source_file = f.source_file AND n.feed_line = f.feed_line
)
SELECT * FROM q
