SELECT * FROM {nearest_unskied of ski_sessions}
