WITH scorings AS (FROM ${finite_scorings})
FROM ${error_metrics}
