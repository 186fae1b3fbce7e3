"""A Spark retail warehouse with Bronze, Silver and Gold layers for POS, IoT and ERP data."""

__version__ = "0.1.0"
