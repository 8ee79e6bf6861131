SELECT account_num, valid_to, client, effective_from, effective_to, deleted_flg
FROM (${incremental_merge})
WHERE dimension = 'accounts'
