SELECT session_id, page_id, action_time, epoch_ms(action_ts) AS action_ms FROM typed_actions
