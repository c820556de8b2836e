-- uses: records
SELECT userid, count(*) AS records, count(DISTINCT ip_address) AS ip_addresses,
       min(batch) AS first_batch, max(batch) AS last_batch,
       last(status ORDER BY batch, id) AS status,
       last(selfexcludeduntil ORDER BY batch, id) AS selfexcludeduntil
FROM records
WHERE userid IS NOT NULL
GROUP BY userid
