-- The base and version rows of a load, without their load dates.
-- uses: founded, versions, stored_copies
WITH origins AS (
    SELECT entityid, entityid::VARCHAR AS entity_ref, copied FROM stored_copies
    QUALIFY row_number() OVER (PARTITION BY entityid ORDER BY relatedid, copied) = 1
    UNION ALL
    SELECT entityid, batch || '/' || id, founding FROM founded
), placed AS (
    SELECT batch, id, entityid, -1 AS relatedid, NULL AS comparestatus FROM founded
    UNION ALL
    SELECT batch, id, entityid, entityid, '0' FROM versions
)
SELECT c.batch, c.id AS source_id, entity_ref, entityid AS id, c.* EXCLUDE (id, batch),
       relatedid, entityid, copied.*, comparestatus
FROM clean c JOIN placed USING (batch, id) JOIN origins USING (entityid)
