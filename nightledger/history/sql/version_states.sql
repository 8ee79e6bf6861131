-- The versions of the source-fed histories, in the shape of source_states.
SELECT dimension, entity_key,
    struct_pack(card_num, account_num, valid_to, client, client_id, last_name, first_name,
        patronymic, date_of_birth, passport_num, passport_valid_to, phone) AS state,
    effective_from, effective_to, deleted_flg
FROM (${all_versions})
WHERE dimension <> 'terminals'
