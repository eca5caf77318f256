SELECT a.persona_guid, a.segment_type, a.start_time, s.* EXCLUDE (features)
FROM {session_activity} a JOIN {slope_features} s ON a.id = s.pid
