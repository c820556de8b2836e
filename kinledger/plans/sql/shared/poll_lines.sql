-- The non-empty lines of the polled bodies, numbered within their poll.
SELECT poll_id, polled_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
FROM (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line != '') AS lines
    FROM api_polls
)
