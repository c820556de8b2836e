-- The fields that say something about who a person is.
SELECT unnest(['first_name', 'last_name', 'dob', 'email', 'postcode', 'address1', 'city',
               'mobilephone', 'username', 'ip_address']) AS field
