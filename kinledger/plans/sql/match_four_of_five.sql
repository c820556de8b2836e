-- uses: rules=four_of_five_rules, matches
SELECT * FROM matches
