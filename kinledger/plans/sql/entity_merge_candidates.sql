-- uses: matches
SELECT a.entityid AS left_entityid, b.entityid AS right_entityid, count(*) AS shared_records,
       max(least(a.rule_count, b.rule_count)) AS strength
FROM matches a JOIN matches b USING (batch, id)
WHERE a.entityid < b.entityid
GROUP BY ALL
