-- The least record of each cluster.
-- uses: clusters
SELECT DISTINCT {batch: root_batch, id: root_id} AS origin FROM clusters
