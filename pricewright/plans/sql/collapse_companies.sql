WITH counts AS (
    SELECT company, if(company IN (FROM ${small_makers}), 'Other', company) AS grouped, count(*) AS n
    FROM laptops
    WHERE company IS NOT NULL
    GROUP BY company
)
SELECT *, (sum(n) OVER (PARTITION BY grouped))::BIGINT AS grouped_n FROM counts
