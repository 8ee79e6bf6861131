WITH clients AS (
    SELECT client_id,
        max(passport_hit::INTEGER) + max(account_hit::INTEGER) + max(multi_city_hit::INTEGER)
            + max(probing_hit::INTEGER) AS rules_hit,
        count(*) AS flagged_rows, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS flagged_amount,
        max(trans_date) AS last_flagged
    FROM (${flagged_rows})
    GROUP BY client_id
)
SELECT row_number() OVER (ORDER BY rules_hit DESC, flagged_amount DESC, client_id)::INTEGER
    AS risk_rank, *
FROM clients
QUALIFY risk_rank <= 100
