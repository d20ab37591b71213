SELECT * EXCLUDE (product) FROM laptops LEFT JOIN laptop_measures USING (laptop_id)
