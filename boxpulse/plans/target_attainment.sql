-- Month-to-date orders per orders tile against the ES (245) and UK (55) monthly targets.
WITH kpi AS ({kpi_table}),
targets(market, target) AS (VALUES ('es', 245), ('uk', 55))
SELECT k.market, k.segment, CAST(k.value AS BIGINT) AS value, CAST(t.target AS BIGINT) AS target,
       CAST(CASE WHEN t.target IS NOT NULL THEN least(greatest(k.value, 0), t.target) END AS BIGINT) AS shown,
       CAST(k.value AS DOUBLE) / t.target AS ratio
FROM kpi k LEFT JOIN targets t ON t.market = k.market
WHERE k.metric = 'orders' AND k.period = 'this_month'
