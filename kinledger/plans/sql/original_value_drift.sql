WITH compared AS (
    SELECT entityid,
           unnest(['email', 'first_name', 'last_name', 'regdate', 'dob', 'postcode', 'mobilephone',
                   'address1', 'city']) AS field_name,
           unnest([email, first_name, last_name, regdate, dob, postcode, mobilephone,
                   address1, city]) AS latest,
           unnest([originalemail, originalfirstname, originallastname, originalregdate, originaldob,
                   originalpostcode, originalmobilephone, originaladdress1, originalcity]) AS original
    FROM (SELECT DISTINCT * FROM user_master WHERE relatedid != -1)
)
SELECT entityid, field_name, count(*) FILTER (latest != original) AS changed_rows,
       count(*) FILTER (original IS NULL) AS filled_rows,
       count(*) FILTER (latest IS NULL) AS lost_rows, count(DISTINCT latest) AS other_values
FROM compared
WHERE latest IS DISTINCT FROM original
GROUP BY ALL
