WITH valid_rows AS (FROM ${valid_events})
SELECT event_id, laptop_id, indicators, n_unseen FROM ${encoded_rows}
