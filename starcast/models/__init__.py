"""Prediction models: two neighbourhood methods, ALS, and embeddings trained with an absolute error loss."""
