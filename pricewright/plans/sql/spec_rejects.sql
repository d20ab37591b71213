WITH offers AS (FROM laptops), checks AS (
    SELECT laptop_id,
           unnest(['screen_resolution', 'cpu', 'ram', 'memory', 'gpu', 'weight']) AS column_name,
           unnest([screen_resolution, cpu, ram, memory, gpu, weight]) AS raw_value,
           unnest([spec.screen_width IS NULL OR spec.screen_height IS NULL,
                   spec.cpu_frequency IS NULL,
                   spec.ram IS NULL,
                   spec.memory_size IS NULL OR spec.memory_type IS NULL,
                   spec.gpu_brand IS NULL,
                   spec.weight IS NULL]) AS faulty
    FROM ${parsed_offers}
)
SELECT laptop_id, column_name, raw_value, if(raw_value IS NULL, 'missing', 'malformed') AS reason
FROM checks
WHERE faulty
