SELECT * FROM {usual_regions of ski_sessions}
