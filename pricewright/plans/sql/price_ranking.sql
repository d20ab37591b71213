-- The clean columns of the enclosing statement's "valid_rows", by their correlation with price.
WITH pairs AS (
    SELECT unnest(names) AS pair, unnest(numbers) AS x, price_euros AS y FROM ${clean_rows}
), placed AS (
    SELECT pair AS feature, coalesce(n, 0) AS n, abs(r) AS abs_r,
           CASE WHEN r IS NOT NULL THEN
               row_number() OVER (ORDER BY r IS NULL, pair = 'Price_euros', abs(r), pair DESC)
           END::INTEGER AS position
    FROM (SELECT unnest(names) AS pair FROM ${clean_columns})
    LEFT JOIN ${pair_correlations} USING (pair)
)
SELECT *, coalesce(position > max(position) OVER () - 21, false) AS selected FROM placed
