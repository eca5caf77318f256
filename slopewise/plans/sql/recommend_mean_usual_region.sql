SELECT persona_guid,
    row_number() OVER (PARTITION BY persona_guid ORDER BY t.distance, pid)::INT AS rank,
    pid, t.distance, cluster, s.* EXCLUDE (pid, features)
FROM {taste_pairs of ski_sessions} t
JOIN {slope_clusters} USING (pid)
JOIN {slope_features} s USING (pid)
WHERE in_region AND NOT skied_by_anyone
QUALIFY rank <= 3
