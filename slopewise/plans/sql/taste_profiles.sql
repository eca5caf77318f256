SELECT persona_guid, visits, list_transform(profile, lambda x: round(x, 9)) AS profile
FROM {profiles of ski_sessions}
