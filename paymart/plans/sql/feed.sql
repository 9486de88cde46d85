-- The feed to stage: all of payment_feed as load 0.
WITH feed_input AS (
    SELECT 0 AS src, * FROM payment_feed
)
