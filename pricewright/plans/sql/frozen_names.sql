-- The features that the price models are trained on, by their names in the clean table.
SELECT unnest([
    'OpSys_No OS', 'company_MSI', 'CPU_BRAND_AMD', 'CPU_BRAND_Intel', 'GPU_BRAND_Intel',
    'GPU_BRAND_AMD', 'company_Acer', 'Weight', 'Memory_Type_Flash', 'typeName_Workstation',
    'typeName_Ultrabook', 'GPU_BRAND_Nvidia', 'typeName_Gaming', 'Memory_Type_HDD', 'CPU_FREQUENCY',
    'Memory_Type_SSD', 'typeName_Notebook', 'ScreenHeight', 'ScreenWidth', 'Ram'
]) AS feature, unnest(range(1, 21)) AS place
