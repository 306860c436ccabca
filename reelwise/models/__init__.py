"""Learned models: latent factors, embeddings, classifiers and clustering."""
