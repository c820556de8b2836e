-- uses: clusters
SELECT * FROM clusters
