-- The runs that belong to a search, with defaults in place of null settings.
SELECT search_id, run_id, coalesce(n_estimators, 100) AS n_estimators,
       coalesce(max_depth, 6) AS max_depth, coalesce(learning_rate, 0.3) AS learning_rate,
       coalesce(min_child_weight, 1) AS min_child_weight, coalesce(gamma, 0) AS gamma,
       coalesce(subsample, 1) AS subsample, coalesce(colsample_bytree, 1) AS colsample_bytree
FROM model_runs
WHERE search_id IS NOT NULL
