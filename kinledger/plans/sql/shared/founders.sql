-- Cleansed records with the ids that follow those of the master.
-- uses: clean
SELECT *, row_number() OVER (ORDER BY batch, id)
          + (SELECT greatest(max(id), max(entityid), 0) FROM user_master) AS entityid
FROM clean
