-- Live subscriptions per market and term, with a total row (term NULL) per market.
WITH live AS (
    SELECT market, duration AS term FROM ({live_cohort_union})
    UNION ALL SELECT 'fr', quantity FROM ({fr_live_cohort}))
SELECT market, term, count(*) AS value FROM live GROUP BY market, term
UNION ALL
SELECT market, NULL, count(term) FROM (SELECT unnest(['es', 'uk', 'fr']) AS market) LEFT JOIN live USING (market) GROUP BY market
