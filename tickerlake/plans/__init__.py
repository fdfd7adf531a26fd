"""The market model and the jobs built on it."""
