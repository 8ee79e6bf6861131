SELECT d.load_dt AS report_dt,
    CASE WHEN d.load_dt <= DATE '2024-03-14' THEN 1 ELSE 2 END AS attempt,
    count(*) FILTER (f.report_dt < d.load_dt) AS carried_rows,
    count(*) FILTER (f.report_dt = d.load_dt AND event_type = 1) AS passport_rows,
    count(*) FILTER (f.report_dt = d.load_dt AND event_type = 2) AS account_rows,
    count(*) FILTER (f.report_dt = d.load_dt AND event_type = 3) AS multi_city_rows,
    count(*) FILTER (f.report_dt = d.load_dt AND event_type = 4) AS probing_rows
FROM (SELECT DISTINCT load_dt FROM card_transactions) d
LEFT JOIN (${fraud_report_build}) f ON f.report_dt <= d.load_dt
GROUP BY d.load_dt
