SELECT persona_guid,
    row_number() OVER (PARTITION BY persona_guid ORDER BY distance, pid)::INT AS rank, pid, distance
FROM {taste_pairs of ski_sessions}
WHERE NOT skied_by_persona
QUALIFY rank <= 3
