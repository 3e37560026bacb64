"""Where results go: versioned state tables and stores outside Spark."""
