"""Estimation and forecasting jobs for sizing upcoming loads."""
