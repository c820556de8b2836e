-- uses: links, labelled
WITH RECURSIVE verdicts AS MATERIALIZED (
    SELECT here, there, same_person FROM labelled
    UNION ALL
    SELECT there, here, same_person FROM labelled
), standing AS MATERIALIZED (
    SELECT here, there FROM links ANTI JOIN verdicts USING (here, there)
    UNION ALL
    SELECT here, there FROM verdicts WHERE same_person
), reach AS (
    SELECT {batch: batch, id: id} AS origin, {batch: batch, id: id} AS node FROM records
    UNION
    SELECT origin, there FROM reach JOIN standing ON here = node
)
SELECT origin.batch, origin.id, min(node).batch AS root_batch, min(node).id AS root_id,
       count(*) AS customer_size, count(*) FILTER (NOT same_person) AS conflicts
FROM reach LEFT JOIN verdicts ON here = origin AND there = node
GROUP BY origin
