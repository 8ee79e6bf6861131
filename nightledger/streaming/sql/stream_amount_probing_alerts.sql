SELECT DISTINCT card_num, trans_date, trans_id, amt FROM (${success_verdicts}) WHERE probing_hit
