"""Machine learning models: break risk, payment forecasting, account segmentation and match suggestions."""
