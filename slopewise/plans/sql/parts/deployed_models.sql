-- The deployed model of every project.
SELECT m.* FROM saved_models m JOIN model_deployments USING (model_id)
QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY deployment_id DESC) = 1
