WITH segments AS (
    SELECT run_id, residual, actual_euros, unnest(['company', 'type_name']) AS attribute,
           unnest([grouped, type_name]) AS segment
    FROM ${euro_residuals}
    JOIN laptops USING (laptop_id)
    LEFT JOIN ${collapse_companies} USING (company)
    WHERE split_name = 'test'
)
SELECT run_id, attribute, segment, count(*) AS n, avg(abs(residual)) AS mae,
       avg(abs(residual) / greatest(abs(actual_euros), pow(2, -52))) AS mape,
       avg(residual) AS mean_residual
FROM segments
WHERE segment IS NOT NULL
GROUP BY ALL
