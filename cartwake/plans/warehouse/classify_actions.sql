SELECT * EXCLUDE (action_ts, action_day) FROM typed_actions
