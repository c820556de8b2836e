-- The landed lines that are not blank, numbered within their file.
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
FROM landing_lines
WHERE ltrim(line, ' ') != ''
