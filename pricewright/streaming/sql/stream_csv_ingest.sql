SELECT file_id, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       count(decimals[13]) FILTER (reason IS NULL) AS n_priced,
       sum(decimals[13]) FILTER (reason IS NULL) AS price_sum
FROM ${typed_lines}
GROUP BY file_id
