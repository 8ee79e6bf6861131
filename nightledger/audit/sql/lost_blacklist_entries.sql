SELECT passport_num, min(file_dt) AS first_file_dt, count(DISTINCT file_dt) AS files,
    min(entry_ts) AS first_entry_ts, (
        SELECT count(DISTINCT client_id) FROM client_hist c
        WHERE c.passport_num = d.passport_num AND c.deleted_flg = 'N'
            AND c.effective_to = TIMESTAMP '9999-12-31'
    ) AS holders
FROM blacklist_drops d
WHERE passport_num IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM (${blacklist_entries}) e WHERE e.passport_num = d.passport_num)
GROUP BY passport_num
