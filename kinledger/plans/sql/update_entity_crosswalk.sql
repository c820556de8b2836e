-- uses: records=waiting_records, survivors, matches, walks
WITH RECURSIVE touching AS (
    SELECT DISTINCT origin, survivor_id
    FROM walks JOIN matches m ON m.batch = node.batch AND m.id = node.id
    JOIN survivors USING (entityid)
), bridged AS (
    SELECT DISTINCT a.survivor_id AS here, b.survivor_id AS there
    FROM touching a JOIN touching b USING (origin)
), reached AS (
    SELECT here AS survivor_id, there AS other FROM bridged
    UNION
    SELECT survivor_id, there FROM reached JOIN bridged ON here = other
)
SELECT entityid, survivor_id AS old_survivor_id, min(other) AS new_survivor_id
FROM survivors JOIN reached USING (survivor_id)
GROUP BY ALL
HAVING new_survivor_id < old_survivor_id
