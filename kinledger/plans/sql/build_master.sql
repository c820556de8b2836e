-- uses: founders=first_founders, founded
-- leaves out: load_date, lastmodifieddate
SELECT batch, id AS source_id, entityid AS id, * EXCLUDE (batch, id, entityid, founding),
       -1::BIGINT AS relatedid, entityid, founding.*, NULL::VARCHAR AS comparestatus
FROM founded
