SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY distance, pid)::INT AS rank,
    persona_guid, pid, distance
FROM recommendation_requests JOIN {taste_pairs of ski_sessions} USING (persona_guid)
WHERE NOT (coalesce(not_skied_only, true) AND skied_by_anyone)
    AND (in_region OR NOT coalesce(usual_region, false))
QUALIFY rank <= coalesce(num_recommendations, 3)
