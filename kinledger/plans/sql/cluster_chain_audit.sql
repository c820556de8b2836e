-- uses: records, clusters, links, origins=cluster_roots, distances
WITH described AS (
    SELECT root_batch, root_id, dob, hops, (SELECT count(*) FROM links WHERE here = node) AS degree
    FROM clusters c JOIN records USING (batch, id)
    JOIN distances ON node.batch = c.batch AND node.id = c.id
    WHERE cluster_size >= 3
)
SELECT root_batch, root_id, count(*) AS records, (sum(degree) // 2)::BIGINT AS links,
       sum(degree) / (count(*) * (count(*) - 1)) AS density, max(hops) AS max_hops,
       count(DISTINCT dob) AS birth_dates
FROM described
GROUP BY ALL
