-- uses: identity_fields
SELECT field AS field_name, val AS field_value, count(*) AS est_rows,
       (SELECT count(*) FROM user_feed) AS total_rows
FROM (UNPIVOT user_feed ON COLUMNS(* EXCLUDE (id, userid)) INTO NAME field VALUE val)
JOIN identity_fields USING (field)
GROUP BY field, val
HAVING est_rows * 200 >= (SELECT count(*) FROM user_feed)
