-- Events by the days between happening and arriving, with the share that has arrived by then.
WITH events AS (
    SELECT DISTINCT 'sub_cancellations' AS source, cancellation_id AS key, created_at FROM sub_cancellations
    UNION ALL SELECT DISTINCT 'invitations', invitation_id, created_at FROM invitations
    UNION ALL SELECT DISTINCT 'ledger_history', history_id, created_at FROM ledger_history
    UNION ALL SELECT DISTINCT 'fr_history', id, created_at FROM fr_history),
arrivals AS (
    SELECT 'sub_cancellations' AS source, cancellation_id AS key, min(arrived_at) AS landed FROM event_arrivals GROUP BY 1, 2
    UNION ALL SELECT 'invitations', invitation_id, min(arrived_at) FROM event_arrivals GROUP BY 1, 2
    UNION ALL SELECT 'ledger_history', history_id, min(arrived_at) FROM event_arrivals GROUP BY 1, 2
    UNION ALL SELECT 'fr_history', fr_history_id, min(arrived_at) FROM event_arrivals GROUP BY 1, 2),
delays AS (
    SELECT source, date_diff('day', CAST(created_at AS DATE), CAST(landed AS DATE)) AS delay_days, count(*) AS events
    FROM events JOIN arrivals USING (source, key) WHERE created_at IS NOT NULL AND landed IS NOT NULL GROUP BY 1, 2)
SELECT source, delay_days, events, CAST(sum(events) OVER w AS BIGINT) AS arrived,
       sum(events) OVER w / sum(events) OVER (PARTITION BY source) AS share
FROM delays WINDOW w AS (PARTITION BY source ORDER BY delay_days)
