"""Sources and sinks for the lake: pages, staged documents, databases, files and downloads."""
