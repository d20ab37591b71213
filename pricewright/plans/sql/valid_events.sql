WITH offers AS (SELECT DISTINCT ON (event_id) * FROM laptop_feed)
FROM ${valid_offers}
