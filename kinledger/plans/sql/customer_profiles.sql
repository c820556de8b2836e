-- uses: survivors, timed_master, dates
WITH holdings AS (
    SELECT survivor_id, count(DISTINCT entityid) AS entities, count(DISTINCT userid) AS accounts,
           count(DISTINCT skinid) AS brands, max(exclusion_end) AS excluded_until
    FROM user_master JOIN survivors USING (entityid) LEFT JOIN dates ON written = selfexcludeduntil
    GROUP BY survivor_id
), details AS (
    SELECT survivor_id,
           last(first_name ORDER BY loaded_at, first_name)
               FILTER (ltrim(first_name, ' ') != '') AS first_name,
           last(last_name ORDER BY loaded_at, last_name)
               FILTER (ltrim(last_name, ' ') != '') AS last_name,
           last(dob ORDER BY loaded_at, dob)
               FILTER (ltrim(dob, ' ') != '') AS dob,
           last(email ORDER BY loaded_at, email)
               FILTER (ltrim(email, ' ') != '') AS email,
           last(mobilephone ORDER BY loaded_at, mobilephone)
               FILTER (ltrim(mobilephone, ' ') != '') AS mobilephone,
           last(landline ORDER BY loaded_at, landline)
               FILTER (ltrim(landline, ' ') != '') AS landline,
           last(struct_pack(address1, postcode, city)
                ORDER BY loaded_at, address1, postcode, city NULLS FIRST)
               FILTER (ltrim(address1, ' ') != '' AND ltrim(postcode, ' ') != '') AS home
    FROM timed_master JOIN survivors USING (entityid)
    GROUP BY survivor_id
)
SELECT * EXCLUDE (home), home.* FROM holdings LEFT JOIN details USING (survivor_id)
