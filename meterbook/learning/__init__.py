"""Models trained on the configuration and its history to help users fill in missing values and prioritize review."""
