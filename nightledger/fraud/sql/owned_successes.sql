-- Each success with every chain of live card, any account and live client valid at its time.
WITH on_card AS MATERIALIZED (
    SELECT t.*, h.account_num
    FROM card_transactions t
    JOIN card_hist h ON h.card_num = t.card_num
    WHERE oper_result = 'SUCCESS' AND deleted_flg = 'N'
        AND trans_date BETWEEN effective_from AND effective_to
),
on_account AS MATERIALIZED (
    SELECT t.*, h.valid_to AS acc_valid_to, h.deleted_flg AS acc_deleted_flg, h.client AS client_id
    FROM on_card t
    JOIN account_hist h ON h.account_num = t.account_num
    WHERE trans_date BETWEEN effective_from AND effective_to
)
SELECT t.*, passport_num AS passport, phone, passport_valid_to,
    rtrim(format('{} {} {}', ifnull(last_name, ''), ifnull(first_name, ''),
        ifnull(patronymic, '')), ' ') AS fio
FROM on_account t
JOIN client_hist h ON h.client_id = t.client_id
WHERE deleted_flg = 'N' AND trans_date BETWEEN effective_from AND effective_to
