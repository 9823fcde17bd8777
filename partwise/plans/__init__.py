"""Pre-execution planning: load plans and query plan inspection."""
