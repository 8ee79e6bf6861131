-- Each source row as a key and one struct of all attributes that any source table has.
SELECT dimension, start_dt,
    CASE dimension WHEN 'cards' THEN card_num WHEN 'accounts' THEN account_num ELSE client_id END
        AS entity_key,
    struct_pack(card_num, account_num, valid_to, client, client_id, last_name, first_name,
        patronymic, date_of_birth, passport_num, passport_valid_to, phone) AS state
FROM (${source_rows})
