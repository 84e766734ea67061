"""Historical and real-time device health."""
