SELECT id, model_id, round(list_dot_product(features[1:5], vectors[1]) + offsets[1], 6) AS score,
    score BETWEEN 0.7 AND 1.3 AS in_band
FROM {complete_pistes} JOIN {deployed_models} ON project_name = 'piste_habit'
