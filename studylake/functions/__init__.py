"""Column expressions for JSON, content hashes, dates, numbers, registry codes and geography."""
