SELECT *, actual - predicted AS e FROM price_estimates WHERE isfinite(actual) AND isfinite(predicted)
