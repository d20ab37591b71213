SELECT laptop_id, (ntile(4) OVER (ORDER BY position) - 1)::INTEGER AS fold_no
FROM ${train_val_test_split}
WHERE split_name = 'train'
