WITH offers AS (FROM laptops)
SELECT laptop_id, unnest(spec), valid FROM ${parsed_offers}
