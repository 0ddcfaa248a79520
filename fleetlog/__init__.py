"""fleetlog: drone flight-log analytics on Spark DataFrames.

Raw exported flight-log CSV lines go in; per-sample UTC clocks, tidy
attitude and magnetometer tables, cleaned tracks, local coordinates,
resampled replay poses and fleet report tables come out.  Every step is a
DataFrame transformation, so one job covers a whole fleet of flights.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
