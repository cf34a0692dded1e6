"""Cross-validation and hyperparameter tuning."""
