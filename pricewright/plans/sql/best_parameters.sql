WITH winners AS (
    SELECT search_id, min(run_id) AS run_id, arg_min(mean_score, run_id) AS mean_score,
           count(*)::INTEGER AS n_tied
    FROM ${cv_results}
    WHERE rank = 1
    GROUP BY search_id
)
FROM winners JOIN ${search_runs} USING (search_id, run_id)
