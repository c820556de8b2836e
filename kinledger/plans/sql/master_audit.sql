-- uses: founders=stored_copies, problems
SELECT * FROM problems
