SELECT * FROM order_event WHERE action_code = 179832750000
