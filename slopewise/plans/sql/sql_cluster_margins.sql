WITH centres AS (
    SELECT (generate_subscripts(vectors, 1) - 1)::INT AS cluster, unnest(vectors) AS centre
    FROM {deployed_models}
    WHERE project_name = 'slope_cluster'
),
pairs AS (
    SELECT pid, cluster, round(list_distance(features, centre), 6) AS distance
    FROM {slope_features}, centres
)
SELECT pid, cluster, distance, lead(cluster) OVER nearest AS runner_up,
    round(lead(distance) OVER nearest - distance, 6) AS margin
FROM pairs
WINDOW nearest AS (PARTITION BY pid ORDER BY distance, cluster)
QUALIFY row_number() OVER nearest = 1
