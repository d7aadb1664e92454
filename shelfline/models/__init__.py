"""Imputation, forecasting and clustering models for the feed data."""
