-- The columns of the clean table of the enclosing statement's "valid_rows", as one list.
SELECT ['Inches', 'Ram', 'Weight', 'Price_euros', 'ScreenWidth', 'ScreenHeight', 'CPU_FREQUENCY',
        'Memory_Size'] || coalesce(list(feature ORDER BY position), []) AS names
FROM ${vocabulary}
