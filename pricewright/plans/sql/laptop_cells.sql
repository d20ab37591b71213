-- One row per offer and column other than the key.
SELECT laptop_id,
       unnest(['company', 'product', 'type_name', 'screen_resolution', 'cpu', 'ram', 'memory', 'gpu',
               'op_sys', 'weight']) AS column_name,
       unnest([company, product, type_name, screen_resolution, cpu, ram, memory, gpu, op_sys,
               weight]) AS text_value,
       NULL::DOUBLE AS number_value
FROM laptops
UNION ALL
SELECT laptop_id, unnest(['inches', 'price_euros']), NULL,
       unnest([if(isnan(inches), NULL, inches), if(isnan(price_euros), NULL, price_euros)])
FROM laptops
