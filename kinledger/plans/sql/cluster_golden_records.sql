-- uses: clusters, clean, record_values
WITH votes AS (
    SELECT root_batch, root_id, field, val FROM clusters JOIN record_values USING (batch, id)
    WHERE val != ''
    GROUP BY root_batch, root_id, field, val
    QUALIFY row_number() OVER (
        PARTITION BY root_batch, root_id, field ORDER BY count(*) DESC, max((batch, id)) DESC) = 1
), elected AS (
    PIVOT votes ON field IN ('first_name', 'last_name', 'dob', 'email', 'mobilephone', 'postcode')
    USING first(val)
), counted AS (
    SELECT root_batch, root_id, count(*) AS records, count(DISTINCT userid) AS accounts,
           count(DISTINCT skinid) AS brands
    FROM clusters JOIN clean USING (batch, id) GROUP BY ALL
)
SELECT * FROM counted LEFT JOIN elected USING (root_batch, root_id)
