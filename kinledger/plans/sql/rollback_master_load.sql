-- uses: stored_keys, timed_master, batch_times
WITH RECURSIVE owned AS MATERIALIZED (
    SELECT row_no, entityid, relatedid, batch, '2024_05_07_16_06_38' AS undone
    FROM stored_rows
    JOIN (SELECT DISTINCT load_date, loaded_at FROM timed_master) USING (load_date)
    ASOF JOIN (FROM batch_times SEMI JOIN batch_ledger USING (batch)) ON loaded_at >= batch_at
), touched AS MATERIALIZED (
    FROM owned WHERE entityid IN (SELECT entityid FROM owned WHERE batch = undone)
), keyed AS MATERIALIZED (
    FROM touched JOIN stored_keys USING (row_no, entityid) WHERE batch != undone
), staying AS (
    SELECT row_no FROM touched WHERE batch < undone OR (batch > undone AND relatedid = -1)
    UNION
    SELECT later.row_no
    FROM staying JOIN keyed earlier USING (row_no)
    JOIN keyed later USING (entityid, rule_name, vals)
    WHERE later.batch > earlier.batch
)
SELECT entityid, batch, if(batch = undone, 'undone', 'unsupported') AS reason,
       count(*) AS removed_rows
FROM touched ANTI JOIN staying USING (row_no)
GROUP BY ALL
