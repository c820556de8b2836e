-- The fewest links from each of the "origins" to each record that it reaches.
-- uses: links
WITH RECURSIVE reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT origin, origin, 0 FROM origins
    UNION ALL
    SELECT DISTINCT r.origin, there, r.hops + 1
    FROM reached r JOIN links ON here = r.node
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.node = there
)
SELECT * FROM reached
