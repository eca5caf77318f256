SELECT persona_guid, not_skied_only, usual_region,
    row_number() OVER (
        PARTITION BY persona_guid, not_skied_only, usual_region ORDER BY distance, pid
    )::INT AS rank,
    pid, distance
FROM {taste_pairs of ski_sessions},
    (VALUES (true), (false)) AS a (not_skied_only),
    (VALUES (true), (false)) AS b (usual_region)
WHERE NOT (not_skied_only AND skied_by_anyone) AND (in_region OR NOT usual_region)
QUALIFY rank <= 3
