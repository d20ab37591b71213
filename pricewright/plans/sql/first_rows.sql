SELECT (row_number() OVER (ORDER BY laptop_id))::INTEGER AS position, *
FROM laptops
QUALIFY position <= 5
