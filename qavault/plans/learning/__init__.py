"""Machine learning models trained on site data for prediction, recommendation and segmentation."""
