-- uses: records, batch_times
WITH timed AS (SELECT * FROM records JOIN batch_times USING (batch))
SELECT a.batch AS left_batch, a.id AS left_id, b.batch AS right_batch, b.id AS right_id,
       date_diff('second', a.batch_at, b.batch_at) AS seconds_apart
FROM timed a JOIN timed b USING (first_name)
WHERE (a.ip_address = b.ip_address OR a.username = b.username) AND a.userid != b.userid
  AND (a.batch, a.id) < (b.batch, b.id) AND seconds_apart <= 120
