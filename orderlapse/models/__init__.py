"""Models trained on order history: risk scoring, forecasting, peer groups and anomaly detection."""
