"""Input and output: declared source schemas, output tables, text exports and shared storage."""
