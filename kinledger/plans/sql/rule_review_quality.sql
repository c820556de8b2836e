-- uses: rules=all_rules, links, labelled
WITH judged AS (
    SELECT rule_name, same_person,
           coalesce(contains(rule_list, if(rule_name = 'ANY', 'M', rule_name)), false) AS fires
    FROM (SELECT rule_name FROM rules UNION ALL SELECT 'ANY')
    LEFT JOIN (FROM labelled LEFT JOIN links USING (here, there)) ON true
)
SELECT rule_name, count(*) FILTER (fires AND same_person) AS true_pos,
       count(*) FILTER (fires AND NOT same_person) AS false_pos,
       count(*) FILTER (NOT fires AND same_person) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS rule_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS rule_recall
FROM judged
GROUP BY rule_name
