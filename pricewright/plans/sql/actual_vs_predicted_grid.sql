SELECT run_id, split_name, 100 * floor(actual_euros / 100) AS actual_lo,
       100 * floor(predicted_euros / 100) AS predicted_lo, count(*) AS n
FROM ${euro_residuals}
GROUP BY ALL
