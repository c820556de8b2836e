-- uses: mobiles
SELECT * FROM mobiles
