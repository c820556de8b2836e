-- For every record, itself and each record that a chain of links leads to.
-- uses: records, links
WITH RECURSIVE reached AS (
    SELECT {batch: batch, id: id} AS origin, origin AS node FROM records
    UNION
    SELECT origin, there FROM reached JOIN links ON here = node
)
SELECT * FROM reached
