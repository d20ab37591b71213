WITH split AS (
    SELECT * EXCLUDE (position) FROM ${train_val_test_split} JOIN ${model_features} USING (laptop_id)
), cells AS (
    UNPIVOT split ON COLUMNS(* EXCLUDE (laptop_id, split_name, price_euros)) INTO NAME name VALUE x
), fitted AS (
    SELECT name, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells
    WHERE split_name = 'train'
    GROUP BY name
), scaled AS (
    SELECT laptop_id, split_name, price_euros, name, (x - mean) / deviation AS z
    FROM cells LEFT JOIN fitted USING (name)
)
SELECT * EXCLUDE (price_euros), price_euros
FROM scaled PIVOT (any_value(z) FOR name IN (
    opsys_no_os, company_msi, cpu_brand_amd, cpu_brand_intel, gpu_brand_intel, gpu_brand_amd,
    company_acer, weight, memory_type_flash, typename_workstation, typename_ultrabook,
    gpu_brand_nvidia, typename_gaming, memory_type_hdd, cpu_frequency, memory_type_ssd,
    typename_notebook, screen_height, screen_width, ram
))
