"""General-purpose DataFrame operators that avoid sending a skewed key to a single task."""
