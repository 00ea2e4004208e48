SELECT * EXCLUDE (load_date) FROM dated_deal_changes
