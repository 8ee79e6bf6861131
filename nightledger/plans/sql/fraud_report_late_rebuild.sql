SELECT * EXCLUDE (rebuilt), count(*) FILTER (NOT rebuilt) AS rows_before,
    count(*) FILTER (rebuilt) AS rows_after
FROM (
    SELECT *, false AS rebuilt FROM (${fraud_report_daily_replay})
    UNION ALL
    SELECT *, true FROM (${fraud_report_build})
)
GROUP BY ALL
HAVING rows_before <> rows_after
