-- The distinct rows of the feed.
SELECT DISTINCT * FROM user_feed
