WITH valid_rows AS (FROM ${valid_laptops})
SELECT laptop_id, inches, ram, weight, price_euros, screen_width, screen_height, cpu_frequency,
       memory_size, indicators
FROM ${encoded_rows}
