-- The deciding verdict on each pair of different, existing records.
-- uses: records
WITH named AS (
    SELECT *, {batch: left_batch, id: left_id} AS a, {batch: right_batch, id: right_id} AS b
    FROM pair_reviews
), existing AS (
    SELECT {batch: batch, id: id} FROM records
)
SELECT least(a, b) AS here, greatest(a, b) AS there, same_person
FROM named
WHERE same_person IS NOT NULL AND a != b AND a IN (FROM existing) AND b IN (FROM existing)
QUALIFY row_number() OVER (PARTITION BY here, there ORDER BY reviewed_at DESC, review_id DESC) = 1
