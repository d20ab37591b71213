WITH scorings AS (
    SELECT run_id, split_name, actual_euros AS actual, residual AS e FROM ${euro_residuals}
)
SELECT run_id, n, round_even(mae, 2) AS mae, round_even(100 * mape, 4) AS mape_percent,
       round_even(r2, 2) AS r2, (rank() OVER (ORDER BY round_even(mae, 2)))::INTEGER AS rank
FROM ${error_metrics}
WHERE split_name = 'test'
