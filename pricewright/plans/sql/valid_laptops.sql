WITH offers AS (FROM laptops)
FROM ${valid_offers}
