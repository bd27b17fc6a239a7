"""End-to-end jobs composed from the operators; each returns one lazy DataFrame."""
