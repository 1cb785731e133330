"""Price models, clustering and the recommender."""
