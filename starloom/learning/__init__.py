"""Models trained on star data: recommendations, forecasts, scores, segments and embeddings."""
