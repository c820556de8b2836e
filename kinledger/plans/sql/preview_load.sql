-- uses: records=waiting_records, matches
SELECT batch, count(*) AS records, count(*) FILTER (entities > 0) AS matched_records,
       sum(entities)::BIGINT AS version_rows, max(entities) AS most_per_record
FROM (
    SELECT batch, id, count(entityid) AS entities
    FROM records LEFT JOIN matches USING (batch, id)
    GROUP BY batch, id
)
GROUP BY batch
