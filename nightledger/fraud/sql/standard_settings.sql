-- The owned successes, to be judged with the usual look-backs and with every delivery in view.
SELECT *, 3600 AS city_seconds, 1200 AS probing_seconds, DATE '9999-12-31' AS seen_through
FROM (${owned_successes})
