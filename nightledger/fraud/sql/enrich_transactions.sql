SELECT trans_id, trans_date AS event_dt, passport, fio, phone, passport_valid_to, acc_valid_to,
    acc_deleted_flg
FROM (${owned_successes})
