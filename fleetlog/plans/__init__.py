"""Query plans: each reads the fleet tables under a root folder and returns a DataFrame."""
