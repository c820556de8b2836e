-- The readable batch labels of the feed and the ledger, with their times.
SELECT batch, try_strptime(batch, '%Y_%m_%d_%H_%M_%S') AS batch_at
FROM (SELECT batch FROM user_feed UNION SELECT batch FROM batch_ledger)
WHERE strftime(batch_at, '%Y_%m_%d_%H_%M_%S') = batch
