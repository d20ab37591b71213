SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(laptop_id)) AS position,
       text_value, number_value, min(laptop_id) AS first_id
FROM ${laptop_cells}
GROUP BY column_name, text_value, number_value
