SELECT request_id, persona_guid,
    CASE
        WHEN num_recommendations < 1 THEN 'count_below_one'
        WHEN persona_guid IS NULL THEN 'no_persona'
        WHEN profile IS NULL THEN 'no_visits'
        WHEN usual_region AND region_id IS NULL THEN 'no_usual_region'
        ELSE 'no_candidates'
    END AS reason
FROM recommendation_requests
ANTI JOIN {recommend_requests} USING (request_id)
LEFT JOIN {taste_profiles} USING (persona_guid)
LEFT JOIN {persona_usual_region} USING (persona_guid)
