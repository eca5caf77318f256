-- Every valid slope's nearest centre in every version of the slope clustering.
WITH centres AS (
    SELECT model_id, (generate_subscripts(vectors, 1) - 1)::INT AS cluster, unnest(vectors) AS centre
    FROM saved_models
    WHERE project_name = 'slope_cluster'
)
SELECT pid, model_id, cluster, list_distance(features, centre) AS distance, features
FROM {slope_features}, centres
QUALIFY row_number() OVER (PARTITION BY pid, model_id ORDER BY distance, cluster) = 1
