-- The entities under which a record is stored as a version, where batches load in turn.
-- uses: founders, matches, links
WITH RECURSIVE placed AS (
    SELECT * FROM (
        SELECT batch, id, entityid FROM founders UNION ALL SELECT batch, id, entityid FROM matches)
    UNION
    SELECT there.batch, there.id, entityid
    FROM placed JOIN links ON here.batch = placed.batch AND here.id = placed.id
    WHERE there.batch > here.batch
)
SELECT * FROM placed EXCEPT SELECT batch, id, entityid FROM founders
