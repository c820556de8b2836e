-- The data lines of usable polls, with their fields in schema order and the batch label last.
-- uses: raw_lines=poll_lines, split_lines, expected_header
WITH headers AS (
    SELECT poll_id, list_transform(fields, lambda name: lower(name)) AS names
    FROM split_lines WHERE place = 1
)
SELECT list_append(
    list_transform(expected, lambda name: fields[list_position(names, name)]),
    strftime(make_timestamp(epoch_us(polled_at)), '%Y_%m_%d_%H_%M_%S')) AS fields
FROM split_lines JOIN headers USING (poll_id), expected_header
WHERE place > 1 AND list_contains(names, 'id')
