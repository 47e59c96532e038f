"""Jobs and query entry points that assemble operators over a folder of source tables."""
