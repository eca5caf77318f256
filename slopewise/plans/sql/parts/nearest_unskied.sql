-- Every persona's three nearest slopes that nobody has skied in some sessions.
SELECT persona_guid,
    row_number() OVER (PARTITION BY persona_guid ORDER BY distance, pid)::INT AS rank, pid, distance
FROM {taste_pairs of {rows}}
WHERE NOT skied_by_anyone
QUALIFY rank <= 3
