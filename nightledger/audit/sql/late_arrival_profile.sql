WITH dated AS (
    SELECT *, trans_date::DATE AS trans_dt FROM card_transactions WHERE trans_date IS NOT NULL
)
SELECT trans_dt, count(*) FILTER (load_dt < trans_dt) AS early_rows,
    count(*) FILTER (load_dt = trans_dt) AS on_time_rows,
    count(*) FILTER (load_dt > trans_dt) AS late_rows,
    max(load_dt - trans_dt)::INTEGER AS max_lag_days,
    coalesce(sum(amt) FILTER (load_dt > trans_dt AND oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2)
        AS late_success_amount,
    trans_dt IN (SELECT load_dt FROM card_transactions) AS has_report
FROM dated
GROUP BY trans_dt
