"""Models trained on order lines for imputation and anomaly detection."""
