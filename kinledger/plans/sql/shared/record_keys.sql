-- A record's values for each rule of which it has all fields.
-- uses: rules, record_values
SELECT batch, id, rule_name, list(val ORDER BY list_position(fields, field)) AS vals
FROM record_values JOIN (SELECT *, unnest(fields) AS field FROM rules) USING (field)
GROUP BY batch, id, rule_name, fields
HAVING count(*) = len(fields)
