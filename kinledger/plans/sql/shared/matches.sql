-- Every record and entity with the rules that fire between them.
-- uses: hits
SELECT batch, id, entityid,
       string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_list,
       count(DISTINCT rule_name)::INT AS rule_count
FROM hits
GROUP BY ALL
