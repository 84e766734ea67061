"""Messages: decoding, encoding, repair and the event contract."""
