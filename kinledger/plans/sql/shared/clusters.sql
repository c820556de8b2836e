-- Each record with the least record and the size of its cluster.
-- uses: walks
SELECT origin.batch, origin.id, min(node).batch AS root_batch, min(node).id AS root_id,
       count(*) AS cluster_size
FROM walks
GROUP BY origin
