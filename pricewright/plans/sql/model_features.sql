WITH valid_rows AS (FROM ${valid_laptops})
SELECT laptop_id, unnest(frozen), price_euros FROM ${frozen_rows}
