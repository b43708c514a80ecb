-- Days on which a KPI is more than 5 spreads from the median of the same weekday's last eight values.
WITH series AS ({daily_series}),
usual AS (
    SELECT s.day, s.market, s.segment, s.metric, s.measure, s.value, median(p.value) AS expected, list(p.value) AS earlier
    FROM series s JOIN series p ON p.market = s.market AND p.segment = s.segment AND p.metric = s.metric
        AND p.measure = s.measure AND s.day - p.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE s.day >= DATE '2025-02-26' GROUP BY 1, 2, 3, 4, 5, 6),
judged AS (SELECT *, list_median(list_transform(earlier, lambda x: abs(x - expected))) AS spread FROM usual)
SELECT day, market, segment, metric, measure, value, expected, spread,
       CASE WHEN value > expected THEN 'up' ELSE 'down' END AS direction
FROM judged WHERE abs(value - expected) > 5 * greatest(spread, 1)
