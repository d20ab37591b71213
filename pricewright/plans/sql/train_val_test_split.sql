WITH shuffled AS (
    SELECT laptop_id, row_number() OVER (ORDER BY md5('42:' || laptop_id), laptop_id) AS position,
           count(*) OVER () AS n, ceil(n / 5) AS held_out
    FROM ${valid_laptops}
    WHERE price_euros > 0
)
SELECT laptop_id, position,
       CASE WHEN position <= n - held_out THEN 'train'
            WHEN position <= n - held_out + ceil(held_out / 2) THEN 'validation'
            ELSE 'test' END AS split_name
FROM shuffled
