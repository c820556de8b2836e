-- uses: records=landed_records, appended
-- leaves out: load_date, lastmodifieddate
SELECT * EXCLUDE (entity_ref) FROM appended
