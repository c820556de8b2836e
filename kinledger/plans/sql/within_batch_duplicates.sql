-- uses: links
SELECT here.batch, here.id AS left_id, there.id AS right_id, rule_list
FROM links
WHERE here.batch = there.batch AND here.id < there.id
