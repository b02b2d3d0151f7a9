"""Extract tables from an archive of horse-racing pages and analyse them with PySpark."""

__version__ = "0.1.0"
