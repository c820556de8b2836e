-- uses: rules=all_rules, founders=first_founders, matches=no_matches, chained_versions
SELECT v.batch, v.id AS source_id, f.batch AS founder_batch, f.id AS founder_id,
       false AS is_base, entityid
FROM chained_versions v JOIN founders f USING (entityid)
UNION ALL
SELECT batch, id, batch, id, true, entityid FROM founders
