SELECT pid, m.model_id,
    round(list_dot_product(features, vectors[1]) + offsets[1], 6) AS x,
    round(list_dot_product(features, vectors[2]) + offsets[2], 6) AS y,
    cluster
FROM {slope_features} JOIN {slope_clusters} USING (pid)
JOIN {deployed_models} m ON project_name = 'slope_reduction'
