"""Models that impute missing values in the report and make next-day forecasts.

Each job trains on earlier rows only, saves the model, scores with the reloaded copy, and stores its holdout
metrics alongside those of a naive baseline.
"""
