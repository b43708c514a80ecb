-- Live subscribers now per market and segment tile.
WITH kpi AS ({kpi_table})
SELECT market, segment, CAST(value AS BIGINT) AS value FROM kpi WHERE metric = 'live_subscribers'
