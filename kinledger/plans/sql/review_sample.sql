-- uses: matches
SELECT batch, id, entityid, rule_count,
       count(*) OVER (PARTITION BY rule_count) AS stratum_pairs,
       stratum_pairs / least(stratum_pairs, 100) AS sample_weight
FROM matches
QUALIFY row_number() OVER (
    PARTITION BY rule_count ORDER BY sha256(batch || '/' || id || '/' || entityid)) <= 100
