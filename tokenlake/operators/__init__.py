"""DataFrame operators over canonical turns."""
