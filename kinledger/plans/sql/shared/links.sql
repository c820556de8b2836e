-- Every two records that satisfy a rule, in both directions.
-- uses: record_keys
SELECT {batch: a.batch, id: a.id} AS here, {batch: b.batch, id: b.id} AS there,
       string_agg(rule_name, ',' ORDER BY rule_name) AS rule_list
FROM record_keys a JOIN record_keys b USING (rule_name, vals)
WHERE here != there
GROUP BY ALL
