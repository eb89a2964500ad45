"""Machine learning jobs for prediction, estimation and clustering on the delivered data."""
