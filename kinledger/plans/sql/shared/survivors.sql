-- Each entity with the least entity that a chain of links leads to, and their number.
-- uses: stored_keys
WITH RECURSIVE linked AS (
    SELECT DISTINCT a.entityid AS here, b.entityid AS there
    FROM stored_keys a JOIN stored_keys b USING (rule_name, vals)
), reached AS (
    SELECT entityid, entityid AS node FROM user_master
    UNION
    SELECT entityid, there FROM reached JOIN linked ON here = node
)
SELECT entityid, min(node) AS survivor_id, count(*) AS group_size FROM reached GROUP BY entityid
