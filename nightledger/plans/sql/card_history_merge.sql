SELECT card_num, account_num, effective_from, effective_to, deleted_flg
FROM (${incremental_merge})
WHERE dimension = 'cards'
