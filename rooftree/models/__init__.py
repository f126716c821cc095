"""Statistical and ML models for prices, price cuts, imputation and market segmentation."""
