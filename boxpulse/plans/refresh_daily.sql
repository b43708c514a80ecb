-- KPI rows of the daily tier (yesterday) at as_of 2027-01-10 12:00:00.
WITH kpi AS ({kpi_table})
SELECT market, segment, metric, period, measure, CAST(value AS BIGINT) AS value FROM kpi WHERE period = 'yesterday'
