-- The correlation of x and y per "pair", over the enclosing statement's "pairs".
SELECT pair, count(x + y) AS n,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 9) END AS r
FROM pairs
GROUP BY pair
