-- New active US recurring (self) and gift subscriptions per shifted day, segment and measure.
SELECT CAST(created_at - INTERVAL 5 HOUR AS DATE) AS day,
       CASE vertical_id WHEN 1 THEN 'women' ELSE 'men' END AS segment,
       CASE subscription_type WHEN 4 THEN 'gift' ELSE 'self' END AS measure,
       CAST(count(*) AS BIGINT) AS value
FROM subscriptions
WHERE is_active = 1 AND subscription_type IN (3, 4) AND vertical_id IN (1, 2) AND created_at IS NOT NULL
GROUP BY 1, 2, 3
