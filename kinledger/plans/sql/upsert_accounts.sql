-- uses: records=waiting_records, clean, timed_master, batch_times
WITH sides AS (
    SELECT userid, loaded_at, batch_at,
           struct_pack(skinid, username, first_name, last_name, email, gender, ip_address, regdate,
                       regip, lastip, dob, postcode, mobilephone, landline, address1, city, county,
                       country, selfexcludeduntil, status) AS details
    FROM (
        (FROM timed_master QUALIFY recency = max(recency) OVER (PARTITION BY userid))
        UNION ALL BY NAME
        (FROM clean JOIN batch_times USING (batch)
         QUALIFY row_number() OVER (PARTITION BY userid ORDER BY batch DESC, id DESC) = 1)
    )
    WHERE userid IS NOT NULL
), decided AS (
    SELECT userid, greatest(s.loaded_at, i.batch_at) AS updated_at,
           CASE WHEN s.loaded_at IS NULL THEN 'inserted' WHEN i.batch_at IS NULL THEN 'kept'
                WHEN i.batch_at < s.loaded_at THEN 'stale'
                WHEN i.details IS NOT DISTINCT FROM s.details THEN 'unchanged'
                ELSE 'updated' END AS outcome,
           if(outcome IN ('kept', 'stale'), s.details, i.details) AS winner
    FROM (FROM sides WHERE loaded_at IS NOT NULL) s
    FULL JOIN (FROM sides WHERE batch_at IS NOT NULL) i USING (userid)
)
SELECT userid, winner.*, updated_at, outcome FROM decided
