-- uses: raw_lines=poll_lines, split_lines, expected_header
WITH compared AS (
    SELECT p.poll_id, endpoint, expected,
           list_transform(fields, lambda name: lower(name)) AS names
    FROM api_polls p LEFT JOIN split_lines s ON s.poll_id = p.poll_id AND place = 1, expected_header
), differences AS (
    SELECT *, coalesce(list_contains(names, 'id'), false) AS usable,
           list_filter(expected, lambda name: NOT list_contains(names, name)) AS absent,
           list_filter(names, lambda name: NOT list_contains(expected, name)) AS surplus
    FROM compared
)
SELECT poll_id, endpoint,
       CASE WHEN NOT usable THEN 'failed' WHEN len(absent) > 0 THEN 'missing'
            WHEN len(names) > 22 THEN 'extra' ELSE 'reordered' END AS problem,
       if(usable, coalesce(array_to_string(absent, ','), ''), NULL) AS missing_names,
       if(usable, coalesce(array_to_string(surplus, ','), ''), NULL) AS unknown_names
FROM differences
WHERE names IS DISTINCT FROM expected
