"""Statistical models on warehouse data: classification, segmentation, forecasting and anomalies."""
