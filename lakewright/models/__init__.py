"""Models trained and scored with Spark."""
