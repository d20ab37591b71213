WITH vectors AS (
    SELECT [*COLUMNS(* EXCLUDE (event_id, laptop_id, price_euros))]::DOUBLE[] AS features, price_euros
    FROM ${stream_feature_job}
), pairs AS (
    SELECT unnest(range(1, 21)) AS pair, unnest(features) AS x, price_euros AS y FROM vectors
)
SELECT feature, coalesce(n, 0) AS n, r FROM ${frozen_names} LEFT JOIN ${pair_correlations} ON pair = place
