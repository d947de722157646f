"""A Spark lakehouse for yearly country happiness rankings: landing, panel, marts, curation and analysis."""

__version__ = "0.1.0"
