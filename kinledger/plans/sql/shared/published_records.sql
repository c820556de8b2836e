-- The least published row of each batch and id.
-- uses: published
SELECT * FROM published p WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch, id ORDER BY p) = 1
