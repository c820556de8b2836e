-- uses: timed_master, batch_times
WITH entered AS (
    SELECT DISTINCT batch, batch_at FROM batch_ledger LEFT JOIN batch_times USING (batch)
), owned AS (
    SELECT batch, relatedid, loaded_at FROM timed_master ASOF JOIN entered ON loaded_at >= batch_at
)
SELECT batch,
       count(*) FILTER (relatedid = -1) AS base_rows,
       count(*) FILTER (relatedid != -1) AS version_rows,
       date_diff('second', batch_at, max(loaded_at)) AS lag_seconds,
       count(relatedid) = 0 AS is_lost
FROM entered LEFT JOIN owned USING (batch)
GROUP BY batch, batch_at
