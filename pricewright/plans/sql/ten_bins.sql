-- Ten equal bins of x per "part", over the enclosing statement's "samples".
WITH ranges AS (
    SELECT part, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS padding, min(x) - padding AS a,
           ((max(x) + padding) - a) / 10 AS width
    FROM samples
    GROUP BY part
), counts AS (
    SELECT part, least(1 + floor((x - a) / width), 10) AS bin, count(*) AS n
    FROM samples JOIN ranges USING (part)
    GROUP BY ALL
)
SELECT part, bins.bin::INTEGER AS bin, a + (bins.bin - 1) * width AS lo, a + bins.bin * width AS hi,
       coalesce(n, 0) AS n, coalesce(n, 0) / total / width AS density
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges) AS bins LEFT JOIN counts USING (part, bin)
