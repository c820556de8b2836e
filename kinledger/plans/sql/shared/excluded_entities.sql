-- The entities that have excluded themselves, with the latest end.
-- uses: dates
SELECT entityid, max(exclusion_end) AS excluded_until
FROM user_master JOIN dates ON written = selfexcludeduntil
GROUP BY entityid
