-- The standard and the four-of-five rules together.
-- uses: standard_rules=rules, four_of_five_rules
SELECT * FROM standard_rules UNION ALL SELECT * FROM four_of_five_rules
