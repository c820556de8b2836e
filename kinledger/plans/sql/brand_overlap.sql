WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY skinid) AS entities
    FROM (SELECT DISTINCT entityid, skinid FROM user_master)
)
SELECT a.skinid AS left_skinid, b.skinid AS right_skinid, count(*) AS shared_entities,
       a.entities AS left_entities, b.entities AS right_entities,
       count(*) / (a.entities + b.entities - count(*)) AS jaccard
FROM customers a JOIN customers b USING (entityid)
WHERE a.skinid < b.skinid
GROUP BY a.skinid, b.skinid, a.entities, b.entities
