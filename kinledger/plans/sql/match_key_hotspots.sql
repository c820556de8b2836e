-- uses: hits
WITH sized AS (
    SELECT rule_name, vals, count(DISTINCT (batch, id)) AS records,
           count(DISTINCT entityid) AS entities, records * entities AS pairs
    FROM hits GROUP BY rule_name, vals
)
SELECT rule_name,
       (row_number() OVER (PARTITION BY rule_name ORDER BY pairs DESC, vals))::INT AS hot_rank,
       vals[1] AS value1, vals[2] AS value2,
       coalesce(vals[3], '') AS value3, coalesce(vals[4], '') AS value4, records, entities, pairs
FROM sized
QUALIFY hot_rank <= 20
