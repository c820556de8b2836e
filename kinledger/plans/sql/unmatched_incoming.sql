-- uses: clean, matches
SELECT * FROM clean ANTI JOIN matches USING (batch, id)
