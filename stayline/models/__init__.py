"""Feature engineering, training, validation, tuning, explainability and registration for Spark ML models."""
