-- Every text in a date field, with its time and with the end of an exclusion that it means.
WITH texts AS (
    SELECT unnest([regdate, dob, selfexcludeduntil]) AS written FROM user_feed
    UNION SELECT selfexcludeduntil FROM user_master
), parsed AS (
    SELECT written, try_strptime(written, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']) AS guess
    FROM texts
)
SELECT written,
       if(regexp_full_match(written, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
          AND year(guess) >= 1900, guess, NULL) AS moment,
       if(ltrim(written, ' ') != '', coalesce(moment::DATE, DATE '9999-12-31'), NULL)
           AS exclusion_end
FROM parsed
