-- uses: timed_master
SELECT entityid, userid, skinid, username, first_name, last_name, email, gender, ip_address,
       regdate, regip, lastip, dob, postcode, mobilephone, landline, address1, city, county,
       country, selfexcludeduntil, status,
       min(loaded_at) OVER entity AS first_loaded, max(loaded_at) OVER entity AS last_loaded,
       count(DISTINCT loaded_at) OVER entity AS loads
FROM timed_master
WINDOW entity AS (PARTITION BY entityid)
QUALIFY recency = max(recency) OVER entity
