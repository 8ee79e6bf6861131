SELECT trans_id, trans_date AS event_dt, passport, fio, phone, account_num, reason
FROM (${account_hits})
