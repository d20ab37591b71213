WITH samples AS (
    SELECT {run_id: run_id, split_name: split_name} AS part, e AS x FROM ${finite_scorings}
)
SELECT unnest(part), bin, lo, hi, n, density FROM ${ten_bins}
