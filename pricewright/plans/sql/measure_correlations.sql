WITH cells AS (
    UNPIVOT (SELECT m.*, price_euros FROM laptop_measures AS m LEFT JOIN laptops USING (laptop_id))
    ON COLUMNS(* EXCLUDE (laptop_id)) INTO NAME name VALUE value
), centred AS (
    SELECT laptop_id, name, value - quantile_disc(value, 0.5) OVER (PARTITION BY name) AS value
    FROM cells
    WHERE isfinite(value)
), pairs AS (
    SELECT [a.name, b.name] AS pair, a.value AS x, b.value AS y
    FROM centred AS a JOIN centred AS b USING (laptop_id)
), listed AS (
    SELECT list(replace(column_name, 'laptop_id', 'price_euros')) AS names
    FROM (DESCRIBE laptop_measures)
)
SELECT col_a, col_b, coalesce(n, 0) AS n, r
FROM (SELECT col_a, unnest(names) AS col_b FROM (SELECT names, unnest(names) AS col_a FROM listed))
LEFT JOIN ${pair_correlations} ON pair = [col_a, col_b]
