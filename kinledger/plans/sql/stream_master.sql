-- uses: records=waiting_records, versions=chained_versions, appended
-- leaves out: load_date, lastmodifieddate
SELECT * FROM appended
