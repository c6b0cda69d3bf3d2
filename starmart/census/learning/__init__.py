"""Models trained on school reports for imputation, forecasting and deriving new dimensions."""
