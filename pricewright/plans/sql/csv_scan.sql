SELECT file_id, integers[1] AS laptop_id, f[2] AS company, f[3] AS product, f[4] AS type_name,
       decimals[5] AS inches, f[6] AS screen_resolution, f[7] AS cpu, f[8] AS ram, f[9] AS memory,
       f[10] AS gpu, f[11] AS op_sys, f[12] AS weight, decimals[13] AS price_euros
FROM ${typed_lines}
WHERE reason IS NULL
