-- Delivered lines with every field read as an integer and as a decimal, and any reject reason.
WITH numbers AS (
    SELECT *,
           [if(regexp_full_match(v, ' *[+-]?[0-9]+ *'), try_cast(v AS BIGINT), NULL) FOR v IN f]
               AS integers,
           [if(regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
               AND isfinite(try_cast(v AS DOUBLE)), try_cast(v AS DOUBLE), NULL) FOR v IN f]
               AS decimals
    FROM ${delivered_lines}
)
SELECT *,
       CASE WHEN f IS NULL THEN 'fields'
            WHEN (f[1] IS NOT NULL AND integers[1] IS NULL)
                OR (f[5] IS NOT NULL AND decimals[5] IS NULL)
                OR (f[13] IS NOT NULL AND decimals[13] IS NULL) THEN 'number'
       END AS reason
FROM numbers
