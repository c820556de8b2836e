-- uses: records=timely_records, founders, matches, links
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT parsed.batch, row_number() OVER (ORDER BY min(landed_at), parsed.batch) AS turn
    FROM judged_lines WHERE reason IS NULL GROUP BY parsed.batch
), onward AS MATERIALIZED (
    SELECT here, there
    FROM links JOIN turns a ON a.batch = here.batch JOIN turns b ON b.batch = there.batch
    WHERE a.turn < b.turn
), placed AS (
    SELECT * FROM (
        SELECT batch, id, entityid FROM founders UNION ALL SELECT batch, id, entityid FROM matches)
    UNION
    SELECT there.batch, there.id, entityid
    FROM placed JOIN onward ON here.batch = placed.batch AND here.id = placed.id
)
SELECT parsed.batch, parsed.id, file_name, outcome, greatest(count(entityid) - 1, 0) AS version_rows
FROM arrivals LEFT JOIN placed ON placed.batch = parsed.batch AND placed.id = parsed.id
GROUP BY parsed.batch, parsed.id, file_name, outcome
