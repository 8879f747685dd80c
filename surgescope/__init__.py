"""surgescope: per-key event-volume anomaly detection on Spark, batch and streaming."""

__version__ = "0.1.0"
