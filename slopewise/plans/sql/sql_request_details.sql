SELECT hits.*, cluster, winners.* EXCLUDE (document_id, item_no, pid), features
FROM {recommend_requests} hits
JOIN {slope_clusters} USING (pid)
JOIN {winning_slopes} winners USING (pid)
JOIN {slope_features} USING (pid)
