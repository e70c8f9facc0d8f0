-- uses: account_counts
SELECT * FROM account_counts
