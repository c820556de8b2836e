-- Data lines with their feed row as the struct "parsed", and the time of a well-formed batch.
-- uses: data_lines
SELECT *,
    {id: if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL),
     userid: if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL),
     skinid: f[3], username: f[4], first_name: f[5], last_name: f[6], email: f[7], gender: f[8],
     ip_address: f[9], regdate: f[10], regip: f[11], lastip: f[12], dob: f[13], postcode: f[14],
     mobilephone: f[15], landline: f[16], address1: f[17], city: f[18], county: f[19],
     country: f[20], selfexcludeduntil: f[21], status: f[22], batch: f[23]} AS parsed,
    if(regexp_full_match(f[23], '\d{4}(_\d\d){5}'), try_strptime(f[23], '%Y_%m_%d_%H_%M_%S'), NULL)
        AS batch_at
FROM (SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS f FROM data_lines)
