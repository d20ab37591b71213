WITH curves AS (FROM ${staged_learning_curves}), watched AS (
    SELECT run_id, round AS best_round, mae AS best_mae, max(round) OVER run AS last_round,
           arg_max(mae, round) OVER run AS last_mae
    FROM curves
    WHERE split_name = 'validation'
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 6), round) = 1
)
SELECT watched.run_id, best_round, best_mae, mae AS train_mae, last_round, last_mae
FROM watched
LEFT JOIN curves ON curves.run_id = watched.run_id AND round = best_round AND split_name = 'train'
