WITH samples AS (
    SELECT split_name AS part, ln(price_euros) AS x
    FROM ${train_val_test_split} JOIN laptops USING (laptop_id)
)
SELECT bin, lo, hi, n FROM ${ten_bins} WHERE part = 'train'
