SELECT slope_type, count(*) AS slopes FROM {slope_features} GROUP BY ALL
