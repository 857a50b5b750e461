"""Machine learning models trained on repo and account activity."""
