SELECT s.* EXCLUDE (features)
FROM {slope_features} s ANTI JOIN {session_activity} a ON a.id = s.pid
