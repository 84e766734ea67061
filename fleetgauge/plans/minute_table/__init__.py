"""The stored minute table: validation, repair and derived tables."""
