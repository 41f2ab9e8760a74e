-- Each delivery of the feed once.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM store_feed
