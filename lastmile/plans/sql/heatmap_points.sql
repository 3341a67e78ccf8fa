SELECT order_id, run_date, lat, lon FROM warehouse
