WITH ranked AS (
    SELECT feature, abs_r, selected, (row_number() OVER (ORDER BY position DESC))::INTEGER AS rank
    FROM ${target_correlation}
    WHERE feature <> 'Price_euros' AND abs_r IS NOT NULL
)
SELECT feature,
       CASE WHEN place IS NULL THEN 'new' WHEN selected THEN 'kept' ELSE 'stale' END AS status,
       abs_r, rank
FROM ranked FULL JOIN ${frozen_names} USING (feature)
WHERE selected OR place IS NOT NULL
