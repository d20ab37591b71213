WITH described AS (
    SELECT 'laptops' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE laptops)
    UNION ALL SELECT 'laptop_feed', row_number() OVER (), * FROM (DESCRIBE laptop_feed)
    UNION ALL SELECT 'laptop_measures', row_number() OVER (), * FROM (DESCRIBE laptop_measures)
), all_rows AS (
    SELECT 'laptops' AS table_name, * FROM laptops
    UNION ALL BY NAME SELECT 'laptop_feed' AS table_name, * FROM laptop_feed
    UNION ALL BY NAME SELECT 'laptop_measures' AS table_name, * FROM laptop_measures
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
)
SELECT table_name, position::INTEGER AS position, column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'string'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM all_rows WHERE all_rows.table_name = described.table_name) AS n_rows,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns,
       count(value) FILTER (column_type <> 'DOUBLE' OR value NOT LIKE '%nan') AS non_null
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, position, column_name, column_type
