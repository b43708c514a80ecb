-- Every dashboard value at as_of 2027-01-10 12:00:00 (97 rows).
SELECT *, TIMESTAMP '2027-01-10 12:00:00' AS as_of
FROM (SELECT * FROM ({us_market_kpis}) UNION ALL SELECT * FROM ({esuk_market_kpis}) UNION ALL SELECT * FROM ({fr_market_kpis}))
