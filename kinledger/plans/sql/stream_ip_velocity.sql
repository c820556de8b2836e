-- uses: records, batch_times
SELECT make_timestamp((epoch_us(batch_at) // 20000000 - back) * 20000000) AS window_start,
       ip_address, count(DISTINCT userid) AS accounts, count(*) AS records,
       count(DISTINCT first_name) AS first_names
FROM records JOIN batch_times USING (batch), range(3) AS slides(back)
WHERE ip_address IS NOT NULL
GROUP BY ALL
HAVING accounts >= 3
