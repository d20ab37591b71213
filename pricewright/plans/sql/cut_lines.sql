-- The enclosing statement's "lines", decoded, with their unquoted fields if their quoting is sound.
WITH decoded AS (
    SELECT * EXCLUDE (line_bytes),
           coalesce(array_to_string(
               [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
           ), '') AS line_text
    FROM lines
)
SELECT *,
       CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
       ] END AS fields
FROM decoded
