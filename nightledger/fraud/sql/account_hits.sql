-- Owned successes on a deleted or expired account.
SELECT *,
    CASE WHEN acc_deleted_flg = 'Y' THEN 'deleted'
         WHEN acc_valid_to < trans_date::DATE THEN 'expired' END AS reason
FROM (${owned_successes})
WHERE reason IS NOT NULL
