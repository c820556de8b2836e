-- Master rows with their original and composite columns as the struct "copied".
-- uses: stored_rows
SELECT *, struct_pack(*COLUMNS('^original|^firstname_|_postcode$')) AS copied FROM stored_rows
