"""DataFrame -> DataFrame operators over many flights, keyed by ``flight_id``."""
