"""posturelab: seat-sensor posture analytics on Spark.

Chairs publish JSON readings (four pressures, two distances, a recline angle and a
reading time).  This package decodes and validates those messages, classifies each
reading into a sitting posture by ordered threshold rules, finds every user's
dominant posture per time window, and writes a posture history, a notification log
and ready-to-send alert messages.  Every step is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs on stored tables
and on Structured Streaming sources.
"""

__version__ = "0.1.0"
