"""Training, scoring and explanation of the demand and churn models."""
