SELECT laptop_id,
       if(row_number() OVER (ORDER BY md5('42:' || laptop_id) DESC) <= ceil(count(*) OVER () / 5),
          'holdout', 'train') AS split_name
FROM laptops
