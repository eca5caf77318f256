WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids AS (
    (SELECT 0 AS pass, row_number() OVER (ORDER BY sha256('2:' || vec_id), v) - 1 AS cluster, v AS c
     FROM vectors QUALIFY cluster < 40)
    UNION ALL
    SELECT pass + 1, cluster, coalesce(mean, c)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(component ORDER BY axis) AS mean
        FROM (
            SELECT cluster, axis,
                   ((sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*))::BIGINT component
            FROM (
                SELECT cluster, unnest(range(64)) AS axis, unnest(v) AS x
                FROM (
                    SELECT v, cluster,
                           list_sum(list_transform(v, lambda x, i: (x - c[i]) * (x - c[i]))) AS d
                    FROM vectors, centroids
                    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY d, cluster) = 1))
            GROUP BY cluster, axis)
        GROUP BY cluster
    ) USING (cluster)
    WHERE pass < 5
), members AS (
    SELECT vec_id, cluster::INT AS cluster, c,
           list_sum(list_transform(v, lambda x, i: (x - c[i]) * (x - c[i])))::BIGINT AS distance
    FROM vectors, centroids
    WHERE pass = 5
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(c, ',')) AS centroid_sha256
FROM members
