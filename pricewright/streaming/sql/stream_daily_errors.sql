SELECT run_id, scored_at::DATE AS day, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse,
       avg(abs(e) / greatest(abs(actual), pow(2, -52))) AS mape
FROM ${finite_scorings}
GROUP BY ALL
