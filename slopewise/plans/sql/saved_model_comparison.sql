WITH assigned AS (FROM {assignments}),
to_clusters AS (
    SELECT model_id, s.pid, s.cluster = o.cluster AS own,
        avg(list_distance(s.features, o.features) ** 2) AS mean_square
    FROM assigned s JOIN assigned o USING (model_id)
    WHERE s.pid <> o.pid
    GROUP BY model_id, s.pid, s.cluster, o.cluster
), sides AS (
    SELECT model_id, pid, min(mean_square) FILTER (own) AS a, min(mean_square) FILTER (NOT own) AS b
    FROM to_clusters
    GROUP BY ALL
)
SELECT model_id, algorithm, len(vectors)::INT AS clusters,
    count(DISTINCT cluster)::INT AS clusters_used,
    coalesce(sum(distance ** 2), 0) AS cost,
    if(clusters_used > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette,
    model_id IN (SELECT model_id FROM {deployed_models}) AS deployed
FROM saved_models LEFT JOIN assigned USING (model_id) LEFT JOIN sides USING (model_id, pid)
WHERE project_name = 'slope_cluster'
GROUP BY model_id, algorithm, vectors
