SELECT column_name, count(DISTINCT text_value) + count(DISTINCT number_value) AS n_distinct
FROM (DESCRIBE laptops) LEFT JOIN ${laptop_cells} USING (column_name)
WHERE column_name <> 'laptop_id'
GROUP BY column_name
UNION ALL
SELECT 'laptop_id', count(DISTINCT laptop_id) FROM laptops
