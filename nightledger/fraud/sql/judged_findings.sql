-- One row per rule hit among the owned rows of `judged`; see card_verdicts.
WITH entries AS (${blacklist_entries}),
counted AS MATERIALIZED (
    SELECT v.*, [
        greatest(
            (SELECT count(*) FROM entries e
             WHERE e.passport_num = v.passport AND e.entry_dt <= v.trans_date::DATE),
            (passport_valid_to < trans_date::DATE)::BIGINT),
        (acc_deleted_flg = 'Y' OR acc_valid_to < trans_date::DATE)::BIGINT,
        multi_city_hit::BIGINT,
        probing_hit::BIGINT
    ] AS hits
    FROM (${card_verdicts}) v
)
SELECT * EXCLUDE (copy_no) FROM (
    SELECT trans_date AS event_dt, passport, fio, phone, rule_no::SMALLINT AS event_type,
        trans_date::DATE AS report_dt, unnest(range(hits[rule_no])) AS copy_no
    FROM counted, range(1, 5) rules(rule_no)
)
