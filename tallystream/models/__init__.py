"""Machine learning jobs: fraud scoring, customer segmentation and anomaly detection."""
