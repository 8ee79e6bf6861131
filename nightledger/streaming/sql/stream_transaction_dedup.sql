SELECT DISTINCT * EXCLUDE (load_dt, disputed) FROM card_transactions
