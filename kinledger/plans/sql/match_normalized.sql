-- uses: record_keys, stored_keys, matches
WITH folded AS (
    SELECT * REPLACE (list_transform(vals, lambda val, place: if(
        fields[place] IN ('ip_address', 'dob', 'mobilephone'), val,
        nullif(regexp_replace(replace(lower(strip_accents(val)), 'ς', 'σ'),
                              '[^\p{L}\p{Nd}]', '', 'g'), ''))) AS vals)
    FROM (FROM record_keys UNION ALL BY NAME FROM stored_keys) JOIN rules USING (rule_name)
), found AS (
    SELECT r.batch, r.id, m.entityid,
           string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_list
    FROM folded r JOIN folded m USING (rule_name, vals)
    WHERE r.batch IS NOT NULL AND m.entityid IS NOT NULL AND list_count(vals) = len(vals)
    GROUP BY ALL
)
SELECT found.*, rule_count IS NULL AS is_gained
FROM found LEFT JOIN matches USING (batch, id, entityid)
