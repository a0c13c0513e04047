"""Input readers with declared schemas, and atomic, crash-safe output writers."""
