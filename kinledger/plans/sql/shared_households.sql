SELECT address1, postcode,
       count(DISTINCT (first_name, last_name, dob))
           FILTER (first_name || last_name || dob IS NOT NULL) AS persons,
       count(DISTINCT last_name) AS surnames, count(DISTINCT userid) AS accounts,
       count(DISTINCT entityid) AS entities
FROM (FROM user_feed UNION ALL BY NAME FROM user_master)
WHERE address1 IS NOT NULL AND postcode IS NOT NULL
GROUP BY address1, postcode
HAVING persons >= 2
