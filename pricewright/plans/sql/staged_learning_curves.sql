WITH stages AS (
    SELECT run_id, split_name, actual AS y, unnest(staged) AS p,
           generate_subscripts(staged, 1)::INTEGER AS round
    FROM round_estimates
)
SELECT run_id, split_name, round, count(*) AS n, avg(abs(y - p)) AS mae,
       avg(-(y * ln(greatest(p, 1e-16)) + (1 - y) * ln(greatest(1 - p, 1e-16)))) AS logloss
FROM stages
WHERE isfinite(y) AND isfinite(p)
GROUP BY ALL
