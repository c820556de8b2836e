SELECT batch, count(*) AS new_rows, (sum(count(*)) OVER (ORDER BY batch))::BIGINT AS total_rows
FROM user_feed
GROUP BY batch
