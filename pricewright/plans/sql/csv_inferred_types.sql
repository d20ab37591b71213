WITH counts AS (
    SELECT file_id, position::INTEGER AS position, count(f[position]) AS n_present,
           count(integers[position]) AS n_integer, count(decimals[position]) AS n_decimal
    FROM (SELECT *, unnest(range(1, 14)) AS position FROM ${typed_lines} WHERE f IS NOT NULL)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_present = 0 THEN 'double' WHEN n_integer = n_present THEN 'bigint'
            WHEN n_decimal = n_present THEN 'double' ELSE 'string' END AS data_type,
       CASE WHEN sum(n_present) OVER files = 0 THEN 'double'
            WHEN bool_and(n_integer = n_present) OVER files THEN 'bigint'
            WHEN bool_and(n_decimal = n_present) OVER files THEN 'double'
            ELSE 'string' END AS merged_type
FROM counts
WINDOW files AS (PARTITION BY position)
