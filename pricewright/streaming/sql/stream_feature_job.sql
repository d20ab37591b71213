WITH valid_rows AS (FROM ${valid_events})
SELECT event_id, laptop_id, unnest(frozen), price_euros FROM ${frozen_rows}
