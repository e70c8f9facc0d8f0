-- uses: lists
SELECT line_id, owner, len(items) AS entries FROM lists
