WITH lines AS (FROM partner_csv_lines),
cut AS (FROM ${cut_lines}),
records AS (
    SELECT body.file_id, body.line_no, head.fields AS names, ${expected_header} AS expected,
           [if(v IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, v) FOR v IN body.fields] AS texts
    FROM cut body JOIN cut head ON head.file_id = body.file_id AND head.line_no = 1
    WHERE body.line_no <> 1 AND len(body.fields) = len(head.fields)
), named AS (
    SELECT file_id, line_no, [texts[list_position(names, name)] FOR name IN expected] AS f,
           [name || '=' || texts[list_position(names, name)]
            FOR name IN list_sort(list_distinct(names))
            IF name <> '' AND NOT list_contains(expected, name)
                AND texts[list_position(names, name)] IS NOT NULL] AS extras
    FROM records
    WHERE list_has_all(list_append(names, 'Inches'), expected)
), offers AS (
    SELECT file_id, line_no, extras, f[2] AS company, f[4] AS type_name, try_cast(f[5] AS DOUBLE) AS inches,
           f[6] AS screen_resolution, f[7] AS cpu, f[8] AS ram, f[9] AS memory, f[10] AS gpu,
           f[11] AS op_sys, f[12] AS weight, try_cast(f[13] AS DOUBLE) AS price_euros
    FROM named
    WHERE (f[1] IS NULL OR regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND try_cast(f[1] AS BIGINT) IS NOT NULL)
        AND list_bool_and([
            v IS NULL OR regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                AND coalesce(isfinite(try_cast(v AS DOUBLE)), false)
            FOR v IN [f[5], f[13]]
        ])
), valid_rows AS (FROM ${valid_offers}),
listed AS (
    SELECT *, [c.prefix || '_' || c.value FOR c IN categories IF c.value IS NOT NULL] AS own,
           (SELECT list(feature ORDER BY position) FROM ${vocabulary}) AS known
    FROM valid_rows
)
SELECT file_id, line_no, inches, ram, weight, price_euros, screen_width, screen_height, cpu_frequency,
       memory_size,
       array_to_string([if(list_contains(own, name), '1', '0') FOR name IN known], '') AS indicators, extras
FROM listed
