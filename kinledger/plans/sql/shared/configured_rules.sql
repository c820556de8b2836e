-- The enabled rules of the rule table. One that names an unknown field can never have a key.
SELECT rule_name, list_distinct(field_names) AS fields
FROM match_rules
WHERE enabled AND list_count(field_names) = len(field_names)
