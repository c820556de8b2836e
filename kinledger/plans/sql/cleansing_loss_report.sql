-- uses: records, clean, mobiles
SELECT ['batch_country', 'batch', 'country', 'total'][grouping(r.batch, region) + 1] AS grain,
       coalesce(r.batch, 'ALL') AS batch, coalesce(region, 'ALL') AS country, count(*) AS records,
       count(r.email) AS email_raw, count(c.email) AS email_clean,
       count(r.landline) AS landline_raw, count(c.landline) AS landline_clean,
       count(r.mobilephone) AS mobile_raw, count(c.mobilephone) AS mobile_clean,
       count(*) FILTER (m.mobile_valid = 'Y') AS mobile_valid
FROM (SELECT *, coalesce(country, 'UNKNOWN') AS region FROM records) r
JOIN clean c USING (batch, id) JOIN mobiles m USING (batch, id)
GROUP BY CUBE (r.batch, region)
