-- Every persona's unrounded mean features over some sessions.
SELECT persona_guid, count(*) AS visits,
    [
        avg(features[1]), avg(features[2]), avg(features[3]),
        avg(features[4]), avg(features[5]), avg(features[6])
    ] AS profile
FROM {segments of {rows}} a JOIN {slope_features} s ON a.id = s.pid
WHERE persona_guid IS NOT NULL
GROUP BY ALL
