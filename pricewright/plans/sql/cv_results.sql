WITH folds AS (
    SELECT run_id, fold_no, -avg((actual - predicted) ** 2) AS score
    FROM fold_estimates
    WHERE fold_no BETWEEN 0 AND 3 AND isfinite(actual) AND isfinite(predicted)
    GROUP BY ALL
), runs AS (
    SELECT search_id, run_id, count(score)::INTEGER AS n_folds,
           if(n_folds = 4, avg(score), NULL) AS mean_score,
           if(n_folds = 4, stddev_pop(score), NULL) AS std_score
    FROM ${search_runs} LEFT JOIN folds USING (run_id)
    GROUP BY search_id, run_id
)
SELECT *,
       if(n_folds = 4,
          rank() OVER (PARTITION BY search_id ORDER BY round(mean_score, 9) DESC NULLS LAST),
          NULL)::INTEGER AS rank
FROM runs
