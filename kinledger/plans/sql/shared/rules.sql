-- The eight standard rules.
SELECT * FROM (VALUES
    ('M1', ['first_name', 'ip_address']),
    ('M2', ['first_name', 'username']),
    ('M3', ['first_name', 'dob', 'city']),
    ('M4', ['first_name', 'postcode']),
    ('M5', ['dob', 'postcode']),
    ('M6', ['address1', 'postcode']),
    ('M7', ['first_name', 'last_name', 'address1', 'city']),
    ('M8', ['first_name', 'mobilephone'])
) AS listed(rule_name, fields)
