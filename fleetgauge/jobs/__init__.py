"""Jobs that run to completion, reading, transforming and writing data at the given paths."""
