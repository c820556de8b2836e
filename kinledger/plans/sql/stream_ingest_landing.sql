-- uses: typed_lines
SELECT parsed.* FROM typed_lines
