-- The feeds to stage: payment_feed as load 0, then payment_feed_delta as load 1.
WITH feed_input AS (
    SELECT 0 AS src, * FROM payment_feed
    UNION ALL BY NAME
    SELECT 1 AS src, * FROM payment_feed_delta
)
