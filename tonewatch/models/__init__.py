"""Features and estimators that are fitted on training data and applied to new data."""
