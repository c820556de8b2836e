-- The rows that the producer publishes.
-- uses: data_lines=poll_data_lines, typed_lines
SELECT parsed.* FROM typed_lines
