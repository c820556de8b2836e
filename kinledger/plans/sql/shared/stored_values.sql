-- One row per master row and non-null text column.
-- uses: stored_rows
UNPIVOT (SELECT * EXCLUDE (id, userid, relatedid) FROM stored_rows)
ON COLUMNS(* EXCLUDE (row_no, entityid)) INTO NAME field VALUE val
