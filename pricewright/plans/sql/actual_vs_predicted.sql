SELECT estimate_id, euros.run_id, euros.laptop_id, features.* EXCLUDE (laptop_id, price_euros),
       actual_euros, predicted_euros, sign(actual - predicted)::INTEGER AS side
FROM ${euro_residuals} AS euros
JOIN price_estimates USING (estimate_id)
LEFT JOIN ${model_features} AS features ON features.laptop_id = euros.laptop_id
WHERE euros.split_name = 'test'
