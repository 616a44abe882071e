"""Training, tuning and inference for tree-based regressors."""
