"""Model training, recommendation jobs and model evaluation."""
