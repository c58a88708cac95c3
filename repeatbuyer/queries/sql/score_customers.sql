SELECT * EXCLUDE (model_id)
FROM saved_model_scores
WHERE model_id = (SELECT model_id FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)
