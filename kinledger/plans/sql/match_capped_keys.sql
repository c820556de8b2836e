-- uses: hits
WITH sized AS (
    SELECT DISTINCT batch, id, entityid, rule_name,
           count(DISTINCT entityid) OVER (PARTITION BY rule_name, vals) > 5 AS is_common
    FROM hits
)
SELECT batch, id, entityid,
       string_agg(rule_name, ',' ORDER BY rule_name) FILTER (NOT is_common) AS rule_list,
       coalesce(string_agg(rule_name, ',' ORDER BY rule_name) FILTER (is_common), '') AS cut_list
FROM sized
GROUP BY ALL
HAVING rule_list IS NOT NULL
