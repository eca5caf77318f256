-- Every persona's usual region over some sessions.
SELECT persona_guid, region_id, count(DISTINCT pid) AS slopes,
    count(*) OVER (PARTITION BY persona_guid) AS regions
FROM {segments of {rows}} a JOIN {slope_features} s ON a.id = s.pid
WHERE persona_guid IS NOT NULL AND region_id IS NOT NULL
GROUP BY persona_guid, region_id
QUALIFY row_number() OVER (PARTITION BY persona_guid ORDER BY slopes DESC, region_id) = 1
