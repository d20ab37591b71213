-- The metrics per run and split of the enclosing statement's "scorings".
SELECT run_id, split_name, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse,
       avg(abs(e) / greatest(abs(actual), pow(2, -52))) AS mape,
       CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual)
            WHEN bool_and(e = 0) THEN 1 ELSE 0 END AS r2,
       stddev_pop(e) AS residual_std
FROM scorings
GROUP BY run_id, split_name
