WITH lines AS (
    SELECT 'laptop_csv_lines' AS table_name, file_id, line_no, line_bytes FROM laptop_csv_lines
    UNION ALL
    SELECT 'partner_csv_lines', file_id, line_no, line_bytes FROM partner_csv_lines
), files AS (
    SELECT table_name, file_id, ${expected_header} AS expected,
           coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
           any_value(line_text) FILTER (line_no = 1) AS header_text,
           count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_lines
    FROM ${cut_lines}
    GROUP BY table_name, file_id
), checked AS (
    SELECT *, [name FOR name IN expected IF name <> 'Inches' AND NOT list_contains(names, name)] AS missing
    FROM files
    WHERE names <> expected
)
SELECT table_name, file_id, if(len(missing) > 0, 'missing', 'layout') AS fault,
       coalesce(array_to_string(missing, ','), '') AS missing_names, len(names)::INTEGER AS n_names,
       header_text, n_lines
FROM checked
