-- The blacklist rows dated exactly midnight of their file's day.
SELECT passport_num, file_dt AS entry_dt
FROM blacklist_drops
WHERE entry_ts = file_dt::TIMESTAMP
