SELECT laptop_id, [*COLUMNS(* EXCLUDE (laptop_id, price_euros))]::DOUBLE[] AS features,
       price_euros AS label, CASE WHEN price_euros > 0 THEN ln(price_euros) END AS log_label
FROM ${model_features}
