-- uses: rules=configured_rules, hits
SELECT DISTINCT batch, id, entityid, rule_name FROM hits
