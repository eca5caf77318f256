SELECT cluster, slope_type, difficulty, count(*) AS slopes
FROM {slope_features} JOIN {slope_clusters} USING (pid)
GROUP BY ALL
