SELECT f.* REPLACE (d.load_dt AS report_dt)
FROM (${fraud_report_build}) f
JOIN (SELECT DISTINCT load_dt FROM card_transactions) d ON f.event_dt::DATE <= d.load_dt
