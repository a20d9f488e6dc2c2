"""Models trained on reviews and votes. Each job saves its model and runs predictions with the saved copy."""
