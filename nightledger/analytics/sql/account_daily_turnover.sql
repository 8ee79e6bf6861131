WITH days AS (
    SELECT account_num, trans_date::DATE AS trans_dt, count(*) AS transactions,
        coalesce(sum(amt) FILTER (oper_type IN ('CASHIN', 'REFUND')), 0)::DECIMAL(28, 2) AS inflow,
        (coalesce(sum(amt), 0) - inflow)::DECIMAL(28, 2) AS outflow
    FROM card_transactions t, LATERAL (
        SELECT DISTINCT account_num FROM card_hist h
        WHERE h.card_num = t.card_num AND h.deleted_flg = 'N' AND h.account_num IS NOT NULL
            AND t.trans_date BETWEEN h.effective_from AND h.effective_to
    )
    WHERE oper_result = 'SUCCESS'
    GROUP BY account_num, trans_dt
)
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY account_num ORDER BY trans_dt))::DECIMAL(28, 2)
    AS running_net
FROM days
