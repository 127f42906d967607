"""The report catalog: each report's dimensions, arguments and execution logic."""
