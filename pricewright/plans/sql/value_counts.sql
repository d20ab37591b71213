SELECT column_name, text_value AS value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value) AS position
FROM ${laptop_cells}
WHERE text_value IS NOT NULL
GROUP BY column_name, text_value
