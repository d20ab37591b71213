-- The vocabulary of the enclosing statement's "valid_rows".
SELECT (row_number() OVER (ORDER BY group_no, value))::INTEGER AS position, prefix, value,
       prefix || '_' || value AS feature, count(*) AS n
FROM (SELECT unnest(categories, recursive := true) FROM valid_rows)
WHERE value IS NOT NULL
GROUP BY group_no, prefix, value
