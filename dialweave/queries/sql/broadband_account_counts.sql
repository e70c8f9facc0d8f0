-- uses: login_counts
SELECT * FROM login_counts
