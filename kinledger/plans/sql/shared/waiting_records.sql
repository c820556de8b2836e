-- The records of the batches that the ledger does not list.
SELECT DISTINCT * FROM user_feed WHERE batch NOT IN (SELECT batch FROM batch_ledger)
