-- The column names that a poll should have.
SELECT ['id', 'userid', 'skinid', 'username', 'first_name', 'last_name', 'email', 'gender',
        'ip_address', 'regdate', 'regip', 'lastip', 'dob', 'postcode', 'mobilephone', 'landline',
        'address1', 'city', 'county', 'country', 'selfexcludeduntil', 'status'] AS expected
