WITH changes AS (
    SELECT DISTINCT n.client_id, n.effective_from AS changed_at
    FROM client_hist n
    JOIN client_hist o ON o.client_id = n.client_id
        AND o.effective_to = n.effective_from - INTERVAL 1 SECOND
    WHERE n.deleted_flg = 'N' AND n.phone IS DISTINCT FROM o.phone
),
spent AS (
    SELECT client_id, changed_at, amt, date_diff('second', changed_at, trans_date) AS elapsed
    FROM changes JOIN (${owned_successes}) USING (client_id)
)
SELECT client_id, changed_at, count(*) FILTER (elapsed >= 0) AS after_rows,
    coalesce(sum(amt) FILTER (elapsed >= 0), 0)::DECIMAL(28, 2) AS after_amount,
    count(*) FILTER (elapsed < 0) AS before_rows,
    coalesce(sum(amt) FILTER (elapsed < 0), 0)::DECIMAL(28, 2) AS before_amount
FROM spent
WHERE elapsed BETWEEN -604800 AND 86399
GROUP BY client_id, changed_at
HAVING after_rows > 0
