-- uses: waiting_records
SELECT * FROM waiting_records
