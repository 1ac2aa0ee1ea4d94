"""Marketing models trained on visits and features. Each model is saved and evaluated on held-out data."""
