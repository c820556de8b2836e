-- uses: labelled, record_values, identity_fields
WITH compared AS (
    SELECT a.field, same_person, a.val = b.val AS agrees
    FROM labelled
    JOIN record_values a ON a.batch = here.batch AND a.id = here.id
    JOIN record_values b ON b.batch = there.batch AND b.id = there.id AND b.field = a.field
)
SELECT field AS field_name,
       count(*) FILTER (same_person) AS same_pairs,
       count(*) FILTER (NOT same_person) AS different_pairs,
       (count(*) FILTER (same_person AND agrees) + 1) / (same_pairs + 2) AS m_prob,
       (count(*) FILTER (NOT same_person AND agrees) + 1) / (different_pairs + 2) AS u_prob,
       log2(m_prob / u_prob) AS agree_weight,
       log2((1 - m_prob) / (1 - u_prob)) AS disagree_weight
FROM identity_fields LEFT JOIN compared USING (field)
GROUP BY field
