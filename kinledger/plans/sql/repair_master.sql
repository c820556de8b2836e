-- uses: founders=stored_copies, founded, problems
WITH broken AS (
    SELECT * FROM user_master SEMI JOIN problems USING (entityid)
), candidates AS (
    SELECT * FROM broken WHERE relatedid = -1
    UNION ALL BY NAME
    SELECT entityid, load_date, lastmodifieddate, originalemail AS email,
           originalfirstname AS first_name, originallastname AS last_name,
           originalregdate AS regdate, originaldob AS dob, originalpostcode AS postcode,
           originalmobilephone AS mobilephone, originaladdress1 AS address1, originalcity AS city
    FROM broken WHERE relatedid != -1
), owned AS (
    SELECT *, struct_pack(userid, skinid, username, first_name, last_name, email, gender,
                          ip_address, regdate, regip, lastip, dob, postcode, mobilephone, landline,
                          address1, city, county, country, selfexcludeduntil, status,
                          load_date, lastmodifieddate) AS own
    FROM (SELECT *, true AS is_candidate FROM candidates UNION ALL SELECT *, false FROM broken)
), chosen AS (
    SELECT * FROM owned WHERE is_candidate
    QUALIFY 1 = row_number() OVER (PARTITION BY entityid ORDER BY
        relatedid NULLS LAST, try_strptime(load_date, '%m-%d-%Y %H:%M:%S') NULLS LAST, own)
), mended AS (
    SELECT entityid, own, -1 AS relatedid, NULL AS comparestatus FROM chosen
    UNION
    SELECT entityid, r.own, entityid, '0'
    FROM owned r JOIN chosen c USING (entityid)
    WHERE NOT r.is_candidate AND (r.relatedid != -1 OR r.own IS DISTINCT FROM c.own)
)
SELECT * FROM user_master ANTI JOIN problems USING (entityid)
UNION ALL BY NAME
SELECT entityid, entityid AS id, unnest(m.own), m.relatedid, m.comparestatus,
       c.email AS originalemail, c.first_name AS originalfirstname,
       c.last_name AS originallastname, c.regdate AS originalregdate, c.dob AS originaldob,
       c.postcode AS originalpostcode, c.mobilephone AS originalmobilephone,
       c.address1 AS originaladdress1, c.city AS originalcity,
       c.first_name || '_' || c.last_name || '_' || c.regip AS firstname_lastname_regip,
       c.first_name || '_' || c.last_name || '_' || c.lastip AS firstname_lastname_lastip,
       c.first_name || '_' || c.last_name || '_' || c.username AS firstname_lastname_username,
       c.first_name || '_' || c.dob || '_' || c.city AS firstname_dob_city,
       c.first_name || '_' || c.postcode AS firstname_postcode,
       c.first_name || '_' || c.mobilephone AS firstname_mobilephone,
       c.dob || '_' || c.postcode AS dob_postcode,
       c.address1 || '_' || c.postcode AS address1_postcode,
       c.first_name || '_' || c.last_name || '_' || c.address1 || '_' || c.city
           AS firstname_lastname_address1_city
FROM mended m JOIN chosen c USING (entityid)
