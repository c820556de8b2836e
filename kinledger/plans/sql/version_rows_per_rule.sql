-- uses: hits, clean, stored_copies
-- leaves out: load_date, lastmodifieddate
SELECT rule_name, c.batch, c.id AS source_id, m.id, c.* EXCLUDE (id, batch),
       m.id AS relatedid, m.entityid, copied.*, '0' AS comparestatus
FROM clean c JOIN hits USING (batch, id) JOIN stored_copies m USING (row_no)
