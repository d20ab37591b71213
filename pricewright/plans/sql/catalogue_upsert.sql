WITH winners AS (
    SELECT DISTINCT ON (laptop_id) * EXCLUDE (changed_at, received_at)
    FROM laptop_feed
    WHERE laptop_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY changed_at DESC, event_id DESC
)
FROM laptops ANTI JOIN winners USING (laptop_id)
UNION ALL BY NAME
FROM winners
