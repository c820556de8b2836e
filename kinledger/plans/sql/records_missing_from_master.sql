-- uses: clean
WITH entered AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (id, batch))) AS fields
    FROM clean WHERE batch IN (SELECT batch FROM batch_ledger)
), stored AS (
    SELECT struct_pack(userid, skinid, username, first_name, last_name, email, gender, ip_address,
                       regdate, regip, lastip, dob, postcode, mobilephone, landline, address1,
                       city, county, country, selfexcludeduntil, status) AS stored_fields
    FROM (FROM user_master UNION ALL FROM master_recent)
)
SELECT * EXCLUDE (fields) FROM entered ANTI JOIN stored ON fields IS NOT DISTINCT FROM stored_fields
