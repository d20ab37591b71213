WITH offers AS (FROM ${csv_scan})
FROM ${valid_offers}
