-- The records that have ever self-excluded.
-- uses: records
SELECT {batch: batch, id: id} AS origin FROM records WHERE ltrim(selfexcludeduntil, ' ') != ''
