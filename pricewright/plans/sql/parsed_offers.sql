-- The rows of the enclosing statement's "offers", with their parsed values in the struct "spec".
WITH pieces AS (
    SELECT *,
           [string_split(string_split(screen_resolution, ' ')[-1], 'x')[1],
            string_split(string_split(screen_resolution, ' ')[-1], 'x')[2],
            left(ram, -2)] AS integer_texts,
           [left(string_split(cpu, ' ')[-1], -3),
            left(string_split(memory, ' ')[1], -2),
            left(weight, -2)] AS decimal_texts
    FROM offers
), numbers AS (
    SELECT * EXCLUDE (integer_texts, decimal_texts),
           [if(regexp_full_match(t, ' *[+-]?[0-9]+ *'), try_cast(t AS BIGINT), NULL)
            FOR t IN integer_texts] AS integers,
           [if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'), try_cast(t AS DOUBLE), NULL)
            FOR t IN decimal_texts] AS decimals,
           if(contains(string_split(memory, ' ')[1], 'TB'), 1024, 1) AS factor
    FROM pieces
), specs AS (
    SELECT * EXCLUDE (integers, decimals, factor), {
        screen_width: integers[1],
        screen_height: integers[2],
        cpu_brand: string_split(cpu, ' ')[1],
        cpu_frequency: if(isfinite(decimals[1]), decimals[1], NULL),
        ram: integers[3],
        memory_size: if(isfinite(decimals[2] * factor), decimals[2] * factor, NULL),
        memory_type: string_split(memory, ' ')[2],
        weight: if(isfinite(decimals[3]), decimals[3], NULL),
        gpu_brand: string_split(gpu, ' ')[1]
    } AS spec
    FROM numbers
)
SELECT *,
       spec.screen_width IS NOT NULL AND spec.screen_height IS NOT NULL
           AND spec.cpu_frequency IS NOT NULL AND spec.ram IS NOT NULL
           AND spec.memory_size IS NOT NULL AND spec.memory_type IS NOT NULL
           AND spec.weight IS NOT NULL AND spec.gpu_brand IS NOT NULL AS valid
FROM specs
