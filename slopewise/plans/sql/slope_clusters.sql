SELECT pid, model_id, cluster, round(distance, 6) AS distance
FROM {assignments} SEMI JOIN {deployed_models} USING (model_id)
