"""Models trained on the link graph. Each returns its output rows and an evaluation metric."""
