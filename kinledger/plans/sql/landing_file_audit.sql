-- uses: typed_lines
WITH files AS (
    SELECT file_name, make_timestamp(min(epoch_us(landed_at))) AS landed_at,
           list(line ORDER BY line_no) AS content
    FROM landing_lines GROUP BY file_name
)
SELECT file_name, f.landed_at,
       count(line_no) AS data_lines,
       count(*) FILTER (len(fields) < 23) AS short_lines,
       count(*) FILTER (len(fields) > 23) AS long_lines,
       count(line_no) FILTER (parsed.id IS NULL) AS null_ids,
       min(parsed.batch) FILTER (batch_at IS NOT NULL) AS first_batch,
       date_diff('second', min(batch_at), f.landed_at) AS delay_seconds,
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY f.landed_at, file_name),
              file_name) AS copy_of
FROM files f LEFT JOIN (SELECT * EXCLUDE (f) FROM typed_lines) USING (file_name)
GROUP BY file_name, f.landed_at, content
