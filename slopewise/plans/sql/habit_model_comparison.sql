WITH training AS (SELECT DISTINCT features[1:5] AS x, (visits > 0)::INT AS y FROM {complete_pistes})
SELECT model_id, count(y) AS evaluated_rows,
    avg((list_dot_product(x, vectors[1]) + offsets[1] - y) ** 2) AS mean_squared_error,
    1 - mean_squared_error / nullif(var_pop(y), 0) AS r2,
    model_id IN (SELECT model_id FROM {deployed_models}) AS deployed
FROM saved_models LEFT JOIN training ON true
WHERE project_name = 'piste_habit'
GROUP BY model_id
