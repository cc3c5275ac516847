-- Creation times written as a long date, parsed to midnight.
SELECT orderItemId, createTime, CAST(try_strptime(createTime, '%d %B %Y') AS TIMESTAMP) AS created_date
FROM order_lines
WHERE regexp_full_match(createTime, '[0-9]{1,2} [A-Z][a-z]+ [0-9]{4}')
  AND try_strptime(createTime, '%d %B %Y') IS NOT NULL
