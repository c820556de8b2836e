-- uses: dates
WITH signups AS (
    SELECT DISTINCT regip, userid, moment FROM user_feed JOIN dates ON written = regdate
    WHERE regip IS NOT NULL AND userid IS NOT NULL AND moment IS NOT NULL AND length(regdate) = 19
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY regip ORDER BY moment) AS gap FROM signups
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY regip ORDER BY moment) AS burst
    FROM gaps
)
SELECT regip, min(moment) AS burst_start, max(moment) AS burst_end,
       count(DISTINCT userid) AS accounts
FROM numbered
GROUP BY regip, burst
HAVING accounts >= 2
