SELECT session_id, user_id, channel, priority FROM rule_labelled_sessions
