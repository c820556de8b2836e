-- The records that arrived before their batch closed.
-- uses: arrivals
SELECT parsed.* FROM arrivals WHERE outcome = 'loaded'
