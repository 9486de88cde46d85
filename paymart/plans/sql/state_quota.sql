WITH numbered AS (
    SELECT source_file, feed_line, record_id, recipient_state,
           row_number() OVER (PARTITION BY upper(recipient_state) ORDER BY source_file, feed_line) AS rn
    FROM payment_feed
    WHERE upper(recipient_state) IN ('TX', 'NY')
)
SELECT source_file, feed_line, record_id, recipient_state FROM numbered WHERE rn <= 125000
