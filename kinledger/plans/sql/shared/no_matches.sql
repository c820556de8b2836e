-- The matches with a master that does not exist yet.
SELECT '' AS batch, 0::BIGINT AS id, 0::BIGINT AS entityid WHERE false
