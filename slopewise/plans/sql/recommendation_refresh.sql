WITH earlier AS (FROM ski_sessions WHERE uploaded_at IS NULL OR uploaded_at < '2026-03-01')
SELECT persona_guid, pid, o.rank AS old_rank, n.rank AS new_rank,
    CASE
        WHEN o.rank IS NULL THEN 'added'
        WHEN n.rank IS NULL THEN 'dropped'
        WHEN o.rank = n.rank THEN 'kept'
        ELSE 'moved'
    END AS change
FROM {nearest_unskied of earlier} o FULL JOIN {recommend_mean} n USING (persona_guid, pid)
