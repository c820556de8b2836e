-- uses: clean
WITH used AS (
    SELECT userid, batch, id, unnest(['ip', 'ip', 'ip', 'email', 'mobile', 'landline']) AS kind,
           unnest([ip_address, regip, lastip, email, mobilephone, landline]) AS id_value
    FROM clean WHERE userid IS NOT NULL
), per_value AS (
    SELECT kind, id_value, count(DISTINCT userid) - 1 AS other_accounts,
           first(userid ORDER BY batch, id) AS first_userid
    FROM used GROUP BY kind, id_value
)
SELECT DISTINCT userid, kind, id_value, other_accounts, first_userid
FROM used JOIN per_value USING (kind, id_value)
WHERE other_accounts > 0
