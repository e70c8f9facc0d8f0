-- Records with a mobile number at both ends, without dialling prefixes.
SELECT * REPLACE (right(caller, 11) AS caller, right(callee, 11) AS callee)
FROM call_records
WHERE regexp_matches(caller, '(?s)1(3[0-9]|5[0-35-9]|7[06-8]|8[0-9]).{8}$')
  AND regexp_matches(callee, '(?s)1(3[0-9]|5[0-35-9]|7[06-8]|8[0-9]).{8}$')
