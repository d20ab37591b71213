WITH chosen AS (
    SELECT feature, (row_number() OVER (ORDER BY position))::INTEGER AS place
    FROM ${target_correlation}
    WHERE selected
)
SELECT col_a, col_b, a.place AS position_a, b.place AS position_b, n, r
FROM ${correlation_matrix}
JOIN chosen AS a ON a.feature = col_a
JOIN chosen AS b ON b.feature = col_b
