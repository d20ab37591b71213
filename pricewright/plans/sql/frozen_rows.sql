-- The enclosing statement's "valid_rows", with the frozen features in the struct "frozen".
SELECT *, {
    opsys_no_os: if(op_sys = 'No OS', 1, 0)::BIGINT,
    company_msi: if(company = 'MSI', 1, 0)::BIGINT,
    cpu_brand_amd: if(cpu_brand = 'AMD', 1, 0)::BIGINT,
    cpu_brand_intel: if(cpu_brand = 'Intel', 1, 0)::BIGINT,
    gpu_brand_intel: if(gpu_brand = 'Intel', 1, 0)::BIGINT,
    gpu_brand_amd: if(gpu_brand = 'AMD', 1, 0)::BIGINT,
    company_acer: if(company = 'Acer', 1, 0)::BIGINT,
    weight: weight,
    memory_type_flash: if(memory_type = 'Flash', 1, 0)::BIGINT,
    typename_workstation: if(type_name = 'Workstation', 1, 0)::BIGINT,
    typename_ultrabook: if(type_name = 'Ultrabook', 1, 0)::BIGINT,
    gpu_brand_nvidia: if(gpu_brand = 'Nvidia', 1, 0)::BIGINT,
    typename_gaming: if(type_name = 'Gaming', 1, 0)::BIGINT,
    memory_type_hdd: if(memory_type = 'HDD', 1, 0)::BIGINT,
    cpu_frequency: cpu_frequency,
    memory_type_ssd: if(memory_type = 'SSD', 1, 0)::BIGINT,
    typename_notebook: if(type_name = 'Notebook', 1, 0)::BIGINT,
    screen_height: screen_height,
    screen_width: screen_width,
    ram: ram
} AS frozen
FROM valid_rows
