-- Every persona beside every valid slope, as some sessions see them, with what the filters ask.
WITH skied AS (SELECT DISTINCT persona_guid, id FROM {segments of {rows}})
SELECT p.persona_guid, s.pid, round(list_distance(profile, features), 6) AS distance,
    EXISTS (FROM skied WHERE id = s.pid) AS skied_by_anyone,
    EXISTS (FROM skied k WHERE id = s.pid AND k.persona_guid = p.persona_guid) AS skied_by_persona,
    coalesce(s.region_id = u.region_id, false) AS in_region
FROM {profiles of {rows}} p LEFT JOIN {usual_regions of {rows}} u USING (persona_guid),
    {slope_features} s
