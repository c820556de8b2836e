-- Founders with their original and composite values as the struct "founding".
-- uses: founders
SELECT *, {
    originalemail: email, originalfirstname: first_name, originallastname: last_name,
    originalregdate: regdate, originaldob: dob, originalpostcode: postcode,
    originalmobilephone: mobilephone, originaladdress1: address1, originalcity: city,
    firstname_lastname_regip: first_name || '_' || last_name || '_' || regip,
    firstname_lastname_lastip: first_name || '_' || last_name || '_' || lastip,
    firstname_lastname_username: first_name || '_' || last_name || '_' || username,
    firstname_dob_city: first_name || '_' || dob || '_' || city,
    firstname_postcode: first_name || '_' || postcode,
    firstname_mobilephone: first_name || '_' || mobilephone,
    dob_postcode: dob || '_' || postcode,
    address1_postcode: address1 || '_' || postcode,
    firstname_lastname_address1_city:
        first_name || '_' || last_name || '_' || address1 || '_' || city} AS founding
FROM founders
