WITH valid_rows AS (FROM ${valid_laptops}), clean AS (FROM ${clean_rows}), pairs AS NOT MATERIALIZED (
    SELECT a * 100000 + unnest(range(1, len(numbers) + 1)) AS pair, x, unnest(numbers) AS y
    FROM (SELECT numbers, unnest(range(1, len(numbers) + 1)) AS a, unnest(numbers) AS x FROM clean)
), cells AS (
    SELECT names, a, unnest(range(1, len(names) + 1)) AS b
    FROM (SELECT names, unnest(range(1, len(names) + 1)) AS a FROM ${clean_columns})
)
SELECT names[a] AS col_a, names[b] AS col_b, coalesce(n, 0) AS n, r
FROM cells LEFT JOIN ${pair_correlations} ON pair = a * 100000 + b
