"""Models trained on access logs: attack classification, client clustering, route inference and traffic forecasting."""
