SELECT d.cluster AS deployed_cluster, p.cluster AS pinned_cluster,
    d.model_id AS deployed_model_id, p.model_id AS pinned_model_id, count(*) AS slopes
FROM {slope_clusters} d JOIN {assignments} p USING (pid)
WHERE p.model_id = (SELECT max(model_id) FROM saved_models WHERE project_name = 'slope_cluster')
GROUP BY ALL
