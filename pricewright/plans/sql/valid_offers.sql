-- The valid rows of the enclosing statement's "offers", with parsed numbers and categories.
WITH flat AS (
    SELECT * EXCLUDE (company, inches, price_euros, ram, weight, spec), unnest(spec),
           if(company IN (FROM ${small_makers}), 'Other', company) AS company,
           if(isfinite(inches), inches, NULL) AS inches,
           if(isfinite(price_euros), price_euros, NULL) AS price_euros
    FROM ${parsed_offers}
    WHERE valid
)
SELECT *, [
    {group_no: 1, prefix: 'company', value: company},
    {group_no: 2, prefix: 'typeName', value: type_name},
    {group_no: 3, prefix: 'CPU_BRAND', value: cpu_brand},
    {group_no: 4, prefix: 'GPU_BRAND', value: gpu_brand},
    {group_no: 5, prefix: 'OpSys', value: op_sys},
    {group_no: 6, prefix: 'Memory_Type', value: memory_type}
] AS categories
FROM flat
