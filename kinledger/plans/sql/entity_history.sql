-- uses: timed_master
WITH states AS (
    SELECT entityid, loaded_at,
           struct_pack(first_name, last_name, email, mobilephone, address1, postcode, status) AS held
    FROM timed_master
    QUALIFY recency = max(recency) OVER (PARTITION BY entityid, loaded_at)
), changes AS (
    SELECT * FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY entityid ORDER BY loaded_at)
)
SELECT entityid, (row_number() OVER in_time)::INT AS version_no, held.*,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY entityid ORDER BY loaded_at)
