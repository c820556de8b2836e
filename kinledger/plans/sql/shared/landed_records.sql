-- The accepted lines of the batches that the ledger does not list.
-- uses: judged_lines
SELECT parsed.* FROM judged_lines
WHERE reason IS NULL AND parsed.batch NOT IN (SELECT batch FROM batch_ledger)
