"""Models trained on term counts and traffic records."""
