WITH valid_rows AS (FROM ${valid_records})
SELECT unnest(frozen), price_euros FROM ${frozen_rows}
