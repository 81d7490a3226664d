"""Models trained on order data: segmentation, churn, recommendations and forecasting."""
