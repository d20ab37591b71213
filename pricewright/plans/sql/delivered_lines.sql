-- Non-empty lines after the header, with their unquoted fields f if there are 13 sound ones.
WITH decoded AS (
    SELECT file_id, line_no,
           array_to_string(
               [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
           ) AS line_text
    FROM laptop_csv_lines
    WHERE line_no <> 1 AND octet_length(line_bytes) > 0
), unquoted AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){13}') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
           ] END AS fields
    FROM decoded
)
SELECT file_id, line_no, line_text,
       [if(field IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, field) FOR field IN fields] AS f
FROM unquoted
