SELECT count(*) AS master_rows,
       count(*) FILTER (relatedid = -1) AS base_rows,
       count(*) FILTER (relatedid != -1) AS version_rows,
       count(DISTINCT entityid) AS entities,
       max(id) AS max_id,
       (SELECT count(*) FROM user_feed) AS feed_rows,
       (SELECT count(DISTINCT (batch, id)) FROM user_feed) AS feed_records,
       (SELECT count(DISTINCT batch) FROM batch_ledger) AS ledger_batches
FROM user_master
