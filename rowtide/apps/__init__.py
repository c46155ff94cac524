"""Long-running applications, configured by files or arguments."""
