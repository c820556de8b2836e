-- uses: stored_keys, stored_rows, timed_master
SELECT rule_name, vals[1] AS value1, vals[2] AS value2,
       coalesce(vals[3], '') AS value3, coalesce(vals[4], '') AS value4, entityid,
       count(*) AS master_rows, max(loaded_at) AS last_loaded
FROM stored_keys JOIN stored_rows USING (row_no, entityid)
LEFT JOIN (SELECT DISTINCT load_date, loaded_at FROM timed_master) USING (load_date)
GROUP BY ALL
