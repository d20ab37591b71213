WITH valid_rows AS (FROM ${valid_laptops}), memberships AS (
    SELECT laptop_id, unnest([f FOR f IN [0, 1, 2, 3] IF f <> fold_no]) AS left_out
    FROM ${kfold_assign}
), pairs AS (
    SELECT {fold_no: left_out, feature: unnest(names)} AS pair, unnest(numbers) AS x, price_euros AS y
    FROM ${clean_rows} JOIN memberships USING (laptop_id)
), best AS (
    SELECT pair.fold_no AS fold_no,
           (row_number() OVER (PARTITION BY pair.fold_no ORDER BY abs(r) DESC, pair.feature))::INTEGER
               AS rank,
           pair.feature AS feature, abs(r) AS abs_r
    FROM ${pair_correlations}
    WHERE r IS NOT NULL AND pair.feature <> 'Price_euros'
    QUALIFY rank <= 20
)
SELECT *, (count(*) OVER (PARTITION BY feature))::INTEGER AS times_selected FROM best
