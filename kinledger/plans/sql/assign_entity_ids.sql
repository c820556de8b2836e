-- uses: waiting_records
SELECT batch, id,
       row_number() OVER (ORDER BY batch, id)
       + (SELECT coalesce(greatest(max(id), max(entityid)), 0) FROM user_master) AS entityid
FROM waiting_records
