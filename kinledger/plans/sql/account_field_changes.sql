-- uses: clean
WITH cells AS (
    SELECT userid, batch, id,
           unnest(['last_name', 'email', 'mobilephone', 'address1', 'postcode',
                   'selfexcludeduntil', 'status']) AS field_name,
           unnest([last_name, email, mobilephone, address1, postcode,
                   selfexcludeduntil, status]) AS new_value
    FROM clean WHERE userid IS NOT NULL
)
SELECT userid, batch, id, field_name, lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY userid, field_name ORDER BY batch, id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
