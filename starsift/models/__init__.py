"""Rating prediction models, with tuning, evaluation and inference."""
