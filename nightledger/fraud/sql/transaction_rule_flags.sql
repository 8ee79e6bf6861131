WITH judged AS (${standard_settings}),
entries AS (${blacklist_entries})
SELECT trans_id, trans_date, card_num, terminal, amt, disputed, client_id,
    (passport_valid_to < trans_date::DATE) IS TRUE OR EXISTS (
        SELECT 1 FROM entries e
        WHERE e.passport_num = v.passport AND e.entry_dt <= v.trans_date::DATE
    ) AS passport_hit,
    (acc_deleted_flg = 'Y' OR acc_valid_to < trans_date::DATE) IS TRUE AS account_hit,
    multi_city_hit, probing_hit
FROM (${card_verdicts}) v
