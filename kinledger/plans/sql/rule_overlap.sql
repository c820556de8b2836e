-- uses: rules=all_rules, matches
SELECT rule_list, count(*) AS pairs, count(DISTINCT (batch, id)) AS records,
       count(DISTINCT entityid) AS entities, count(*) / (SELECT count(*) FROM matches) AS pair_share
FROM matches
GROUP BY rule_list
