WITH offers AS (FROM laptops), readings AS (
    SELECT unnest(['cpu_frequency', 'ram', 'memory_size', 'weight']) AS feature,
           unnest([right(cpu, 3), right(ram, 2), right(string_split(memory, ' ')[1], 2),
                   right(weight, 2)]) AS unit,
           unnest([spec.cpu_frequency, spec.ram, spec.memory_size, spec.weight]) AS value
    FROM ${parsed_offers}
)
SELECT feature, unit, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       feature || ':' || unit
           IN ('cpu_frequency:GHz', 'ram:GB', 'memory_size:GB', 'memory_size:TB', 'weight:kg')
           AS expected
FROM readings
WHERE value IS NOT NULL
GROUP BY feature, unit
