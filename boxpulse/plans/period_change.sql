-- Day and month change of every period KPI, percent rounded half up, as the number tiles show it.
WITH kpi AS ({kpi_table}),
wide AS (
    SELECT market, segment, metric, measure,
           max(value) FILTER (WHERE period = 'today') AS today,
           max(value) FILTER (WHERE period = 'yesterday') AS yesterday,
           max(value) FILTER (WHERE period = 'this_month') AS this_month,
           max(value) FILTER (WHERE period = 'last_month') AS last_month
    FROM kpi WHERE period <> 'now' GROUP BY 1, 2, 3, 4),
pairs AS (
    SELECT market, segment, metric, measure, 'day' AS comparison, today AS cur, yesterday AS prev FROM wide
    UNION ALL
    SELECT market, segment, metric, measure, 'month', this_month, last_month FROM wide)
SELECT market, segment, metric, measure, comparison, CAST(cur AS BIGINT) AS current, CAST(prev AS BIGINT) AS last,
       CAST(CASE WHEN prev <> 0 THEN abs(floor(100.0 * (cur - prev) / prev + 0.5)) END AS BIGINT) AS change_pct,
       CASE WHEN prev <> 0 THEN CASE WHEN cur > prev THEN 'up' ELSE 'down' END END AS direction
FROM pairs
