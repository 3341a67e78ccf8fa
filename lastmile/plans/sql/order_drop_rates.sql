SELECT run_date, raw_rows, clean_rows, drop_rate_pct, drop_rate_pct <= 5.0 AS passed FROM rates
