-- uses: records=published_records, founders=first_founders, matches=no_matches, chained_versions
WITH counted AS (
    SELECT batch, count(*) AS published_rows,
           (SELECT count(*) FROM records r WHERE r.batch = p.batch) AS base_rows,
           (SELECT count(*) FROM chained_versions v WHERE v.batch = p.batch) AS version_rows
    FROM published p GROUP BY batch
)
SELECT batch, published_rows, published_rows - base_rows AS rejected_rows, base_rows, version_rows,
       (sum(base_rows + version_rows) OVER (ORDER BY batch))::BIGINT AS master_rows
FROM counted
