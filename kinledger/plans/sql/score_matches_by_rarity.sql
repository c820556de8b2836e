-- uses: matches, record_values, stored_values, identity_fields
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY field, val) AS holders
    FROM (SELECT DISTINCT entityid, field, val FROM stored_values JOIN identity_fields USING (field))
)
SELECT batch, id, entityid, count(*)::INT AS agreeing_fields,
       sum(log2((SELECT count(DISTINCT entityid) FROM user_master) / holders)) AS score
FROM matches JOIN record_values USING (batch, id) JOIN held USING (entityid, field, val)
GROUP BY batch, id, entityid
