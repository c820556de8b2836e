-- Five core fields, and each choice of four of them.
SELECT 'D' || (skipped + 1) AS rule_name,
       list_filter(['first_name', 'last_name', 'dob', 'email', 'postcode'],
                   lambda field, place: place != skipped) AS fields
FROM range(6) AS choices(skipped)
