SELECT persona_guid,
    row_number() OVER (PARTITION BY persona_guid ORDER BY slope_type, pid) AS row_no,
    pid, cluster, slope_type, difficulty, name
FROM {visit_history} JOIN {slope_clusters} USING (pid)
WHERE persona_guid IS NOT NULL
