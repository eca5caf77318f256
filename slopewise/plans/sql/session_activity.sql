SELECT * EXCLUDE (uploaded_at) FROM {segments of ski_sessions}
