WITH cells AS (
    SELECT unnest(range(1, 14)) AS position,
           unnest([laptop_id::VARCHAR, company, product, type_name, (inches + 0)::VARCHAR,
                   screen_resolution, cpu, ram, memory, gpu, op_sys, weight,
                   (price_euros + 0)::VARCHAR]) AS value
    FROM ${csv_scan}
), header AS (
    SELECT unnest(range(1, 14)) AS position,
           unnest(['laptop_ID', 'Company', 'Product', 'TypeName', 'Inches', 'ScreenResolution', 'Cpu',
                   'Ram', 'Memory', 'Gpu', 'OpSys', 'Weight', 'Price_euros']) AS column_name
)
SELECT header.position::INTEGER AS position, column_name,
       CASE WHEN header.position = 1 THEN 'bigint' WHEN header.position IN (5, 13) THEN 'double'
            ELSE 'string' END AS data_type,
       count(cells.position) AS n_rows, count(value) AS non_null, count(DISTINCT value) AS n_distinct
FROM header LEFT JOIN cells ON cells.position = header.position
GROUP BY ALL
