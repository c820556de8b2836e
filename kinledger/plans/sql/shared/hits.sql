-- Every record, master row and rule that fires between them.
-- uses: record_keys, stored_keys
SELECT * FROM record_keys JOIN stored_keys USING (rule_name, vals)
