WITH past AS (FROM ski_sessions WHERE uploaded_at IS NULL OR uploaded_at < '2026-03-01'),
pairs AS (
    SELECT t.*, v.visits IS NOT NULL AS hit
    FROM {taste_pairs of past} t LEFT JOIN {distinct_visits} v USING (persona_guid, pid)
    WHERE NOT skied_by_persona
    QUALIFY bool_or(hit) OVER (PARTITION BY persona_guid)
), filters (usual_region) AS (
    VALUES (false), (true)
), lists AS (
    SELECT * FROM filters JOIN pairs ON in_region OR NOT usual_region
    QUALIFY row_number() OVER (PARTITION BY usual_region, persona_guid ORDER BY distance, pid) <= 3
)
SELECT *, personas_hit / nullif(personas, 0) AS hit_rate
FROM (
    SELECT usual_region, (SELECT count(DISTINCT persona_guid) FROM pairs) AS personas,
        count(pid) AS recommendations, count(*) FILTER (hit) AS hits,
        count(DISTINCT persona_guid) FILTER (hit) AS personas_hit
    FROM filters LEFT JOIN lists USING (usual_region)
    GROUP BY usual_region
)
