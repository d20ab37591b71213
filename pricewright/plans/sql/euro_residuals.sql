SELECT estimate_id, run_id, laptop_id, split_name,
       if(label_kind = 'price', actual, exp(actual)) AS actual_euros,
       if(label_kind = 'price', predicted, exp(predicted)) AS predicted_euros,
       actual_euros - predicted_euros AS residual
FROM ${finite_scorings} JOIN model_runs USING (run_id)
WHERE label_kind IN ('price', 'log_price') AND isfinite(actual_euros) AND isfinite(predicted_euros)
