-- The live US subscribers, whatever was stored before.
SELECT * FROM ({live_subs_ranked})
