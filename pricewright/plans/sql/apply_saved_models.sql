SELECT model_id, laptop_id, if(count(leaf_value) = count(*), sum(leaf_value), NULL) AS predicted
FROM ${saved_tree_leaves}
GROUP BY model_id, laptop_id
