SELECT cluster, count(*) AS slopes,
    avg(height_difference) AS avg_height_difference,
    min(height_difference) AS min_height_difference,
    max(height_difference) AS max_height_difference,
    avg(length) AS avg_length, min(length) AS min_length, max(length) AS max_length
FROM {slope_features} JOIN {slope_clusters} USING (pid)
GROUP BY ALL
