-- A master row's values for each rule of which it has all fields.
-- uses: rules, stored_values
SELECT row_no, entityid, rule_name, list(val ORDER BY list_position(fields, field)) AS vals
FROM stored_values JOIN (SELECT *, unnest(fields) AS field FROM rules) USING (field)
GROUP BY row_no, entityid, rule_name, fields
HAVING count(*) = len(fields)
