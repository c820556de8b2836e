-- The records with their email, landline and mobile number cleansed.
-- uses: records, mobiles
SELECT r.* REPLACE (
    if(regexp_full_match(email, '[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\.[A-Za-z]*\n?'), email, NULL)
        AS email,
    if(length(replace(landline, '-', '')) = 10, replace(landline, '-', ''), NULL) AS landline,
    mobile_clean AS mobilephone)
FROM records r JOIN mobiles m ON m.batch = r.batch AND m.id = r.id
