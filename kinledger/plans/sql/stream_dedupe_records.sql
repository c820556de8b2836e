SELECT DISTINCT * FROM user_feed
