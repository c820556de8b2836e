-- uses: origins=excluded_records, distances
SELECT node.batch, node.id, hops, origin.batch AS source_batch, origin.id AS source_id
FROM distances
QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, origin) = 1
