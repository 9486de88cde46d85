-- uses: feed staging
q AS (
    SELECT DISTINCT source_file, feed_line, has_product FROM numbers
)
SELECT f.source_file, f.feed_line, q.has_product
FROM payment_feed f JOIN q USING (source_file, feed_line)
