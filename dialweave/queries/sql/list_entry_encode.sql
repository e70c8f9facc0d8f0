-- uses: entries
SELECT line_id, owner, string_agg(concat(member, ':', calls, '|'), '' ORDER BY entry_no) AS list_text
FROM entries
GROUP BY ALL
