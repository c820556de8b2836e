-- The accepted lines, and whether each came within ten seconds of the first of its batch.
-- uses: raw_lines=file_timed_lines, judged_lines
SELECT parsed, file_name,
       CASE WHEN parsed.batch IN (SELECT batch FROM batch_ledger) THEN 'listed'
            WHEN landed_at > min(landed_at) OVER (PARTITION BY parsed.batch) + INTERVAL 10 SECOND
            THEN 'late' ELSE 'loaded' END AS outcome
FROM judged_lines
WHERE reason IS NULL
