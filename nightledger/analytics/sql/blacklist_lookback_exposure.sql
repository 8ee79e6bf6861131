WITH listed AS (
    SELECT passport_num, min(entry_dt) AS listed_dt FROM (${blacklist_entries}) GROUP BY ALL
),
spent AS (
    SELECT passport_num, listed_dt, amt, listed_dt - trans_date::DATE AS days_before
    FROM (${owned_successes}) JOIN listed ON passport = passport_num
)
SELECT passport_num, listed_dt, count(*) FILTER (days_before >= 1) AS before_rows,
    coalesce(sum(amt) FILTER (days_before >= 1), 0)::DECIMAL(28, 2) AS before_amount,
    count(*) FILTER (days_before <= 0) AS since_rows,
    coalesce(sum(amt) FILTER (days_before <= 0), 0)::DECIMAL(28, 2) AS since_amount
FROM spent
WHERE days_before <= 7
GROUP BY ALL
