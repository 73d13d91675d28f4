"""Models trained on the warehouse: forecasts, retention, segmentation, recommendations, pricing."""
