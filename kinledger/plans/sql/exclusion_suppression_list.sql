-- uses: excluded_entities, timed_master
WITH contacts AS (
    SELECT entityid, unnest(['email', 'mobilephone', 'landline']) AS channel,
           unnest([email, mobilephone, landline]) AS contact
    FROM user_master
)
SELECT channel, contact, count(DISTINCT entityid) AS entities,
       max(e.excluded_until) AS excluded_until
FROM contacts JOIN excluded_entities e USING (entityid)
WHERE contact IS NOT NULL AND e.excluded_until >= (SELECT max(loaded_at)::DATE FROM timed_master)
GROUP BY channel, contact
