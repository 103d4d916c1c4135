"""Table sources and sinks: declared schemas, checked reads, exports and durable stores."""
