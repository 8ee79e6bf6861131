-- The three source tables in the history's terms: trimmed, renamed, and with one stamp.
SELECT 'cards' AS dimension, rtrim(card_num, ' ') AS card_num, rtrim(account, ' ') AS account_num,
    coalesce(update_dt, create_dt) AS start_dt
FROM bank_cards
UNION ALL BY NAME
SELECT 'accounts' AS dimension, rtrim(account, ' ') AS account_num, valid_to,
    rtrim(client, ' ') AS client, coalesce(update_dt, create_dt) AS start_dt
FROM bank_accounts
UNION ALL BY NAME
SELECT 'clients' AS dimension, rtrim(client_id, ' ') AS client_id,
    rtrim(last_name, ' ') AS last_name, rtrim(first_name, ' ') AS first_name,
    rtrim(patronymic, ' ') AS patronymic, date_of_birth, rtrim(passport_num, ' ') AS passport_num,
    passport_valid_to, rtrim(phone, ' ') AS phone, coalesce(update_dt, create_dt) AS start_dt
FROM bank_clients
