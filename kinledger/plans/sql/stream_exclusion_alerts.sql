-- uses: records, matches, excluded_entities, batch_times, dates
SELECT batch, id, entityid, userid, skinid, excluded_until
FROM records JOIN matches USING (batch, id) JOIN excluded_entities USING (entityid)
JOIN batch_times USING (batch) LEFT JOIN dates ON written = selfexcludeduntil
WHERE excluded_until >= batch_at::DATE AND (exclusion_end IS NULL OR exclusion_end < batch_at::DATE)
