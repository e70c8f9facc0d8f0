-- uses: similar_callers
SELECT * FROM similar_callers
