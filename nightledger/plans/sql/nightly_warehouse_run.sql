SELECT f.* REPLACE (newest.day AS report_dt)
FROM (SELECT * FROM (${fraud_report_build}) UNION ALL SELECT * FROM (${new_findings})) f
JOIN (SELECT max(day) AS day FROM (${admitted_days})) newest ON f.event_dt::DATE <= newest.day
