-- Throughput and cost of each successful curation run.
SELECT run_id, run_date,
       CAST(records_loaded AS DOUBLE) / nullif(CAST(execution_time_seconds AS DOUBLE), 0) AS records_per_second,
       capacity_seconds / 3600 * 0.44 + records_loaded / 1000 * 0.005 AS cost,
       (capacity_seconds / 3600 * 0.44 + records_loaded / 1000 * 0.005) / nullif(CAST(records_loaded AS DOUBLE), 0) * 1000000 AS cost_per_million,
       (capacity_seconds / 3600 * 0.44 + records_loaded / 1000 * 0.005) / nullif(CAST(records_loaded AS DOUBLE), 0) * 1000000 * 10 * 30 AS monthly_projection
FROM etl_runs WHERE status = 'SUCCEEDED'
