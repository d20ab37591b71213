-- The clean table of the enclosing statement's "valid_rows", as lists of names and of values.
WITH listed AS (
    SELECT *, [c.prefix || '_' || c.value FOR c IN categories IF c.value IS NOT NULL] AS own,
           ${clean_columns} AS names
    FROM valid_rows
)
SELECT laptop_id, company, price_euros, names,
       [inches, ram, weight, price_euros, screen_width, screen_height, cpu_frequency, memory_size]
           || [list_contains(own, name)::DOUBLE FOR name IN names[9:]] AS numbers
FROM listed
