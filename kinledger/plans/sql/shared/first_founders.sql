-- Cleansed records with ids from 1.
-- uses: clean
SELECT *, row_number() OVER (ORDER BY batch, id) AS entityid FROM clean
