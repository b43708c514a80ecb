-- The KPI table at as_of 2027-01-10 12:00:00 merged into an empty store.
WITH kpi AS ({kpi_table})
SELECT market, segment, metric, period, measure, CAST(value AS BIGINT) AS value, TIMESTAMP '2027-01-10 12:00:00' AS as_of FROM kpi
