"""Change-data-capture jobs for PySpark that replicate a topic of JSON events to a keyed table."""

__version__ = "0.1.0"
