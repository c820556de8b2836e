-- Each entity with the invariants that it breaks.
-- uses: founded
WITH counted AS (
    SELECT entityid,
           if(count(*) FILTER (relatedid = -1) = 0, count(*), 0) AS no_base_row,
           nullif(count(*) FILTER (relatedid = -1), 1) AS several_base_rows,
           count(*) FILTER (id != entityid) AS id_mismatch,
           count(*) FILTER (relatedid NOT IN (-1, entityid)) AS bad_related_id,
           if(count(DISTINCT copied) > 1, count(*), 0) AS copies_differ,
           count(*) FILTER (relatedid = -1 AND copied IS DISTINCT FROM founding) AS stale_copy
    FROM founded GROUP BY entityid
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (entityid)) INTO NAME problem VALUE bad_rows)
WHERE bad_rows > 0
