-- uses: records=waiting_records, appended
-- leaves out: load_date, lastmodifieddate
SELECT * EXCLUDE (entity_ref) FROM appended
QUALIFY comparestatus = '0' OR count(*) OVER (PARTITION BY batch, source_id) = 1
