-- uses: timed_master
WITH calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(loaded_at))::TIMESTAMP, max(loaded_at), INTERVAL 1 MONTH)) AS opens
    FROM timed_master
), states AS (
    SELECT opens, skinid, status, min(loaded_at) OVER so_far >= opens AS is_new
    FROM calendar JOIN timed_master ON loaded_at < opens + INTERVAL 1 MONTH
    WINDOW so_far AS (PARTITION BY opens, entityid)
    QUALIFY recency = max(recency) OVER so_far
)
SELECT strftime(opens, '%Y-%m') AS load_month, coalesce(skinid, 'UNKNOWN') AS skinid,
       coalesce(status, 'UNKNOWN') AS status, count(*) AS entities,
       count(*) FILTER (is_new) AS new_entities
FROM states
GROUP BY ALL
