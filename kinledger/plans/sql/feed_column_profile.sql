-- uses: records, expected_header
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (userid) FROM records)
    ON COLUMNS(* EXCLUDE (batch, id)) INTO NAME field_name VALUE val
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY field_name, val) AS uses FROM cells
)
SELECT field_name,
       (SELECT count(*) FROM records) - count(val) AS null_records,
       count(*) FILTER (ltrim(val, ' ') = '') AS blank_records,
       count(DISTINCT val) AS distinct_values,
       max(length(val))::INT AS max_length,
       first(val ORDER BY uses DESC, val) AS top_value,
       coalesce(max(uses), 0) AS top_records
FROM (SELECT unnest(expected[3:]) AS field_name FROM expected_header)
LEFT JOIN counted USING (field_name)
GROUP BY field_name
