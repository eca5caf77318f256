SELECT persona_guid, first(cluster ORDER BY visits DESC, cluster) AS cluster,
    max(visits) AS cluster_visits, sum(visits)::BIGINT AS total_visits
FROM {cluster_affinity}
GROUP BY ALL
