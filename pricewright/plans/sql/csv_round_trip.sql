SELECT laptop_id, nullif(company, '') AS company, nullif(product, '') AS product,
       nullif(type_name, '') AS type_name, if(isnan(inches), NULL, inches) AS inches,
       nullif(screen_resolution, '') AS screen_resolution, nullif(cpu, '') AS cpu,
       nullif(ram, '') AS ram, nullif(memory, '') AS memory, nullif(gpu, '') AS gpu,
       nullif(op_sys, '') AS op_sys, nullif(weight, '') AS weight,
       if(isnan(price_euros), NULL, price_euros) AS price_euros
FROM laptops
