-- uses: splits
SELECT * FROM splits
