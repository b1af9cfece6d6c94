"""Machine learning jobs that train on the cleaned datasets."""
