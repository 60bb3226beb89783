"""Customer feature engineering and k-means segmentation."""
