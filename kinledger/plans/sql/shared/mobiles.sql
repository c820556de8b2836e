-- Each record's cleansed mobile number and its validity.
-- uses: records
WITH dialled AS (
    SELECT batch, id, mobilephone, country,
           regexp_replace(mobilephone, '[^0-9]', '', 'g') AS digits,
           regexp_matches(mobilephone, '^[^0-9]*\+') AS has_plus
    FROM records
), planned AS (
    SELECT d.*, p.calling_code, p.min_length,
           left(ltrim(CASE
               WHEN has_plus THEN substr(digits, length(calling_code) + 1)
               WHEN starts_with(digits, trunk_prefix) THEN substr(digits, length(trunk_prefix) + 1)
               ELSE digits END, '0'), max_length) AS number
    FROM dialled d
    LEFT JOIN dial_plans p ON if(has_plus, starts_with(digits, calling_code), p.country = d.country)
    QUALIFY row_number() OVER (
        PARTITION BY batch, id ORDER BY length(calling_code) DESC, p.country) = 1
)
SELECT batch, id, mobilephone, country,
       if(length(number) >= 2, calling_code || number, NULL) AS mobile_clean,
       if(length(number) >= 2 AND length(number) >= min_length, 'Y', 'N') AS mobile_valid
FROM planned
