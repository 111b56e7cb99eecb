SELECT session_id, step, action_ts, page_id, next_page AS next_page_id, dwell_ms FROM session_steps
