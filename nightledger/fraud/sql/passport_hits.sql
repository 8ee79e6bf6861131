-- Owned successes once per blacklist entry in force, or else once if the passport has expired.
SELECT o.*, e.entry_dt, (passport_valid_to < trans_date::DATE) IS TRUE AS expired
FROM (${owned_successes}) o
LEFT JOIN (${blacklist_entries}) e ON e.passport_num = o.passport AND e.entry_dt <= trans_date::DATE
WHERE e.entry_dt IS NOT NULL OR expired
