"""Lane, port and seasonal statistics."""
