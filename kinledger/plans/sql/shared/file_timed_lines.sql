-- The landed lines that are not blank, numbered within their file and timed by its first.
SELECT file_name, line_no, first_landed AS landed_at, line,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
FROM (SELECT *, min(landed_at) OVER (PARTITION BY file_name) AS first_landed FROM landing_lines)
WHERE ltrim(line, ' ') != ''
