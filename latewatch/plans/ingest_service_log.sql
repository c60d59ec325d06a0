-- Each distinct log row once, with the UTC date of its event time.
SELECT *, CAST(ts AS DATE) AS event_date FROM (SELECT DISTINCT * FROM service_log)
