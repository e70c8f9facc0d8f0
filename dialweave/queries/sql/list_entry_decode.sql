-- uses: entries
SELECT line_id, entry_no, owner, member, calls FROM entries
