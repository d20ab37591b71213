WITH valid_rows AS (FROM ${valid_laptops}), pairs AS (
    SELECT {company: company, feature: unnest(names)} AS pair, unnest(numbers) AS x, price_euros AS y
    FROM ${clean_rows}
    WHERE company IS NOT NULL
)
SELECT pair.company AS company,
       (row_number() OVER (PARTITION BY pair.company ORDER BY abs(r) DESC, pair.feature))::INTEGER
           AS rank,
       pair.feature AS feature, n, r
FROM ${pair_correlations}
WHERE r IS NOT NULL AND pair.feature <> 'Price_euros'
QUALIFY rank <= 20
