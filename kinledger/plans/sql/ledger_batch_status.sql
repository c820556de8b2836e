WITH counted AS (
    SELECT batch,
           (SELECT count(*) FROM user_feed f WHERE f.batch = b.batch) AS feed_rows,
           (SELECT count(DISTINCT id) FROM user_feed f WHERE f.batch = b.batch) AS feed_records,
           (SELECT count(*) FROM batch_ledger l WHERE l.batch = b.batch) AS ledger_entries
    FROM (SELECT batch FROM user_feed UNION SELECT batch FROM batch_ledger) b
)
SELECT *,
       CASE WHEN ledger_entries = 0 THEN 'new' WHEN feed_rows = 0 THEN 'ledger_only' ELSE 'seen' END
           AS batch_state,
       ledger_entries = 0 AND EXISTS (FROM batch_ledger l WHERE l.batch > c.batch) AS is_late
FROM counted c
