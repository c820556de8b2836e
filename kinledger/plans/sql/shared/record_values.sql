-- One row per cleansed record and non-null text field.
-- uses: clean
UNPIVOT (SELECT * EXCLUDE (userid) FROM clean)
ON COLUMNS(* EXCLUDE (batch, id)) INTO NAME field VALUE val
