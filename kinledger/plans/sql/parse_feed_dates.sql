-- uses: records, dates
SELECT batch, id, r.moment AS registered_at, b.moment::DATE AS birth_date,
       x.moment::DATE AS excluded_until,
       concat_ws(',', if(regdate IS NOT NULL AND r.moment IS NULL, 'regdate', NULL),
                      if(dob IS NOT NULL AND b.moment IS NULL, 'dob', NULL),
                      if(selfexcludeduntil IS NOT NULL AND x.moment IS NULL,
                         'selfexcludeduntil', NULL)) AS unreadable
FROM records
LEFT JOIN dates r ON r.written = regdate
LEFT JOIN dates b ON b.written = dob
LEFT JOIN dates x ON x.written = selfexcludeduntil
