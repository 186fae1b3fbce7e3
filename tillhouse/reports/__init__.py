"""Business reports. Each takes Silver data, unless Bronze is specified, and returns a DataFrame."""
