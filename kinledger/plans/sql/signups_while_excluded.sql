-- uses: records, matches, timed_master, dates
SELECT r.batch, r.id, m.entityid, r.userid, registered.moment AS registered_at,
       max(barred.moment::DATE) AS excluded_until
FROM records r JOIN matches USING (batch, id) JOIN timed_master m USING (entityid)
JOIN dates registered ON registered.written = r.regdate
JOIN dates barred ON barred.written = m.selfexcludeduntil
WHERE r.userid != m.userid AND loaded_at <= registered.moment
  AND barred.moment::DATE >= registered.moment::DATE
GROUP BY ALL
