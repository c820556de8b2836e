-- The lines after each file's header.
-- uses: split_lines
SELECT * FROM split_lines WHERE place > 1
