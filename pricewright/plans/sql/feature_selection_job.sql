WITH valid_rows AS (FROM ${valid_records})
SELECT (row_number() OVER (ORDER BY position))::INTEGER AS position, feature, abs_r
FROM ${price_ranking}
WHERE selected
