-- uses: rules, hits, matches
SELECT batch, rule_name, count(row_no) AS row_pairs,
       count(DISTINCT (id, entityid)) FILTER (id IS NOT NULL) AS entity_pairs,
       count(DISTINCT id) AS records,
       count(DISTINCT (id, entityid)) FILTER (rule_count = 1) AS sole_pairs
FROM (SELECT DISTINCT batch, rule_name FROM user_feed, rules)
LEFT JOIN (FROM hits JOIN matches USING (batch, id, entityid)) USING (batch, rule_name)
GROUP BY batch, rule_name
