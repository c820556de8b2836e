-- uses: records, clean
WITH compared AS (
    SELECT batch, id, unnest(['email', 'landline', 'mobilephone']) AS field_name,
           unnest([r.email, r.landline, r.mobilephone]) AS raw_value,
           unnest([c.email, c.landline, c.mobilephone]) AS clean_value
    FROM records r JOIN clean c USING (batch, id)
)
SELECT *, if(clean_value IS NULL, 'dropped', 'rewritten') AS outcome
FROM compared
WHERE raw_value IS DISTINCT FROM clean_value
