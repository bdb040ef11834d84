"""Model fitting on Spark ML: clustering, classifiers, forecasting and feature encoding."""
