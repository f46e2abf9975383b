"""Training, tuning and explaining MLlib tree models that predict finishing position."""
