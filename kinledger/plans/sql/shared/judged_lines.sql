-- Data lines with the reason for rejecting them, if any.
-- uses: typed_lines
WITH faults AS (
    SELECT *, CASE WHEN len(fields) != 23 THEN 'field_count'
                   WHEN parsed.id IS NULL THEN 'bad_id'
                   WHEN batch_at IS NULL THEN 'bad_batch' END AS fault
    FROM typed_lines
)
SELECT *, coalesce(fault, if(row_number() OVER arrival > 1, 'duplicate', NULL)) AS reason
FROM faults
WINDOW arrival AS (
    PARTITION BY fault, parsed.batch, parsed.id ORDER BY landed_at, file_name, line_no)
