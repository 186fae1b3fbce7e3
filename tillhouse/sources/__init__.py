"""Sources and sinks: the landing area, parsers for its three file formats, and table storage."""
