-- The entities under which a record is stored as a version, where loads see only the master.
-- uses: matches
SELECT batch, id, entityid FROM matches
