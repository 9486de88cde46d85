-- uses: feed staging
q AS (
    SELECT DISTINCT source_file, feed_line, date_of_payment, payment_publication_date FROM numbers
)
SELECT f.source_file, f.feed_line, q.date_of_payment, q.payment_publication_date
FROM payment_feed f JOIN q USING (source_file, feed_line)
