-- The master rows with a readable load date, ranked from the earliest to the last.
SELECT *, row_number() OVER (ORDER BY loaded_at,
    userid NULLS FIRST, skinid NULLS FIRST, username NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, email NULLS FIRST, gender NULLS FIRST, ip_address NULLS FIRST,
    regdate NULLS FIRST, regip NULLS FIRST, lastip NULLS FIRST, dob NULLS FIRST,
    postcode NULLS FIRST, mobilephone NULLS FIRST, landline NULLS FIRST, address1 NULLS FIRST,
    city NULLS FIRST, county NULLS FIRST, country NULLS FIRST, selfexcludeduntil NULLS FIRST,
    status NULLS FIRST) AS recency
FROM (SELECT *, try_strptime(load_date, '%m-%d-%Y %H:%M:%S') AS loaded_at FROM user_master)
WHERE strftime(loaded_at, '%m-%d-%Y %H:%M:%S') = load_date
