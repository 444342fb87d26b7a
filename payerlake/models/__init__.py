"""Risk scoring, member segmentation, pricing and forecasting models, each fitted on its full training set."""
