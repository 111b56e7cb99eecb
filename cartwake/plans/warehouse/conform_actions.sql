SELECT user_id, session_id, page_id, city_id, action_ts, kind,
    CASE WHEN session_id IS NULL THEN 'no_session' WHEN action_ts IS NULL THEN 'bad_time' END AS reject_reason
FROM typed_actions
