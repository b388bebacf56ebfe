"""Models trained on shop history: recommendation, classification, forecasting, segmentation and anomaly detection."""
