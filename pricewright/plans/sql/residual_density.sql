WITH scorings AS (FROM ${finite_scorings}), curves AS (
    SELECT run_id, split_name, stddev_pop(e) AS sigma, stddev_samp(e) * pow(count(*), -0.2) AS b,
           min(e) - 3 * b AS low, max(e) + 3 * b AS high
    FROM scorings
    GROUP BY run_id, split_name
    HAVING min(e) < max(e)
), points AS (
    SELECT *, low + i * ((high - low) / 199) AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS i FROM curves)
), heights AS (
    SELECT run_id, split_name, i, x,
           avg(exp(-pow((x - e) / b, 2) / 2) / b) / sqrt(2 * pi()) AS smoothed,
           any_value(exp(-pow(x / sigma, 2) / 2) / sigma) / sqrt(2 * pi()) AS normal
    FROM points JOIN scorings USING (run_id, split_name)
    GROUP BY run_id, split_name, i, x
)
SELECT run_id, split_name, i, x, if(smoothed < 1e-15, 0, smoothed) AS density,
       if(normal < 1e-15, 0, normal) AS normal_density
FROM heights
