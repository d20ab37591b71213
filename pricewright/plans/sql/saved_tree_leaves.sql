-- The leaf value that each valid laptop reaches in each delivered tree; null on a fault.
WITH RECURSIVE nodes AS (
    FROM saved_trees LEFT JOIN ${frozen_names} USING (feature)
), vectors AS (
    SELECT laptop_id, unnest(range(1, 21)) AS place, unnest(features) AS x FROM ${feature_vectors}
), starts AS (
    SELECT laptop_id,
           unnest((SELECT list(DISTINCT {model_id: model_id, tree: tree}) FROM nodes), recursive := true)
    FROM vectors
    WHERE place = 1
), walks AS (
    SELECT laptop_id, model_id, tree, 1::HUGEINT AS node FROM starts
    UNION ALL
    SELECT laptop_id, model_id, tree, 2 * node + if(x <= threshold, 0, 1)
    FROM walks JOIN nodes USING (model_id, tree, node) JOIN vectors USING (laptop_id, place)
    WHERE isfinite(threshold)
), arrivals AS (
    SELECT laptop_id, model_id, tree, leaf_value
    FROM walks JOIN nodes USING (model_id, tree, node)
    WHERE feature IS NULL AND isfinite(leaf_value)
)
FROM starts LEFT JOIN arrivals USING (laptop_id, model_id, tree)
