-- uses: judged_lines
SELECT file_name, line_no, line, reason FROM judged_lines WHERE reason IS NOT NULL
