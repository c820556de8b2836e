-- uses: records
SELECT r.batch, r.id, entityid,
       count(*) FILTER (r.ip_address = m.ip_address) > 0 AS by_ip,
       count(*) FILTER (r.username = m.username) > 0 AS by_username,
       count(*) AS matched_rows
FROM records r JOIN user_master m USING (first_name)
WHERE r.ip_address = m.ip_address OR r.username = m.username
GROUP BY ALL
