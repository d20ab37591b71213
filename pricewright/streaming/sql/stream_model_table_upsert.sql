WITH valid_rows AS (FROM ${valid_events}), winners AS (
    SELECT DISTINCT ON (laptop_id) laptop_id, event_id, frozen, price_euros
    FROM ${frozen_rows}
    WHERE laptop_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY changed_at DESC, event_id DESC
)
SELECT laptop_id, event_id, unnest(frozen), price_euros FROM winners
UNION ALL BY NAME
FROM ${model_features} ANTI JOIN winners USING (laptop_id)
