FROM ${model_features}
QUALIFY ram = first(ram) OVER (ORDER BY laptop_id)
