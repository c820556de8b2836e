-- uses: survivors
SELECT * FROM survivors
