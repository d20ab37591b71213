-- The last value of each list but the first is the default that null stands for.
WITH trees AS (SELECT unnest([40, 100]) AS n_estimators),
depths AS (SELECT *, unnest([5, 7, 10, 13, 6]) AS max_depth FROM trees),
rates AS (SELECT *, unnest([0.01, 0.05, 0.1, 0.2, 0.3])::DOUBLE AS learning_rate FROM depths),
children AS (SELECT *, unnest([7, 10, 12, 15, 1]) AS min_child_weight FROM rates),
gains AS (SELECT *, unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0])::DOUBLE AS gamma FROM children),
row_shares AS (SELECT *, unnest([0.8, 1.0, 1.0])::DOUBLE AS subsample FROM gains),
points AS (SELECT *, unnest([0.8, 1.0, 1.0])::DOUBLE AS colsample_bytree FROM row_shares),
candidates AS (SELECT *, count(*)::INTEGER AS n_points FROM points GROUP BY ALL),
runs AS (FROM ${search_runs} JOIN ${cv_results} USING (search_id, run_id))
SELECT candidates.*, count(run_id) AS n_runs, coalesce(bool_or(n_folds = 4), false) AS done
FROM candidates NATURAL LEFT JOIN runs
GROUP BY ALL
