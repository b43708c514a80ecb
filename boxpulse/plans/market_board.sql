-- Metric by period grid of every market at as_of 2027-01-10 12:00:00.
WITH kpi AS ({kpi_table})
SELECT market, segment, metric, measure,
       CAST(max(value) FILTER (WHERE period = 'now') AS BIGINT) AS now,
       CAST(max(value) FILTER (WHERE period = 'today') AS BIGINT) AS today,
       CAST(max(value) FILTER (WHERE period = 'yesterday') AS BIGINT) AS yesterday,
       CAST(max(value) FILTER (WHERE period = 'this_month') AS BIGINT) AS this_month,
       CAST(max(value) FILTER (WHERE period = 'last_month') AS BIGINT) AS last_month
FROM kpi GROUP BY market, segment, metric, measure
