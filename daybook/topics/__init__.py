"""The co-occurrence graph of repository topics."""
