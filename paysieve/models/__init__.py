"""Machine learning models that complement the static fraud rules."""
