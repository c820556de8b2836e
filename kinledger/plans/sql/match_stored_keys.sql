-- uses: founded, stored_values
WITH offered AS (
    UNPIVOT (SELECT batch, id, founding.* FROM founded)
    ON COLUMNS('_') INTO NAME field VALUE val
), agreeing AS (
    SELECT DISTINCT batch, id, entityid, field FROM offered JOIN stored_values USING (field, val)
)
SELECT batch, id, entityid,
       string_agg(field, ',' ORDER BY list_position([
           'firstname_lastname_regip', 'firstname_lastname_lastip', 'firstname_lastname_username',
           'firstname_dob_city', 'firstname_postcode', 'firstname_mobilephone', 'dob_postcode',
           'address1_postcode', 'firstname_lastname_address1_city'], field)) AS key_list,
       count(*)::INT AS key_count
FROM agreeing
GROUP BY ALL
