WITH misses AS (
    SELECT model_id, tree,
           if(bool_and(leaf_value IS NOT NULL) OVER so_far,
              price_euros - sum(leaf_value) OVER so_far, NULL) AS e
    FROM ${saved_tree_leaves} JOIN laptops USING (laptop_id)
    WHERE isfinite(price_euros) AND price_euros > 0
    WINDOW so_far AS (PARTITION BY model_id, laptop_id ORDER BY tree)
)
SELECT model_id, tree, count(e) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse
FROM (SELECT DISTINCT model_id, tree FROM saved_trees) LEFT JOIN misses USING (model_id, tree)
GROUP BY model_id, tree
