-- uses: records, matches
WITH ranked AS (
    SELECT *, rule_count = max(rule_count) OVER (PARTITION BY batch, id) AS is_best FROM matches
)
SELECT batch, id, min(entityid) FILTER (is_best) AS entityid,
       coalesce(max(rule_count), 0) AS rule_count, count(rule_list) AS candidates,
       count(*) FILTER (is_best) > 1 AS is_tied
FROM records LEFT JOIN ranked USING (batch, id)
GROUP BY batch, id
