"""Models trained on historical strike data, each evaluated against a simple baseline on a held-out period."""
