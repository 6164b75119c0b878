"""Jobs that train, save and apply machine learning models."""
