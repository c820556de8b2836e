-- Lines with their fields.
-- uses: raw_lines
SELECT *, list_transform(
    regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
    lambda field: if(starts_with(field, '"'),
                     replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                     field)) AS fields
FROM raw_lines
