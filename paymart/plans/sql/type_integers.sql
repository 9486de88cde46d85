-- uses: feed staging
q AS (
    SELECT DISTINCT source_file, feed_line, number_of_payments, program_year FROM typed
)
SELECT f.source_file, f.feed_line, q.number_of_payments, q.program_year
FROM payment_feed f JOIN q USING (source_file, feed_line)
