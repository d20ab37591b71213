SELECT ram, (row_number() OVER (ORDER BY min(laptop_id)))::INTEGER AS position, count(*) AS n,
       count(price_euros) AS n_priced, min(price_euros) AS min_price,
       avg(price_euros) AS mean_price, max(price_euros) AS max_price
FROM ${model_features}
GROUP BY ram
