WITH counts AS (
    SELECT day, prefix, value, count(*) AS n
    FROM (SELECT changed_at::DATE AS day, unnest(categories, recursive := true) FROM ${valid_events})
    WHERE day IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, feature IS NULL AS unseen
FROM counts LEFT JOIN ${category_vocabulary} USING (prefix, value)
