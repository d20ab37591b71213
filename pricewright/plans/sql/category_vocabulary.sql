WITH valid_rows AS (FROM ${valid_laptops})
FROM ${vocabulary}
