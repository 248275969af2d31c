"""Data sources and sinks: landed files, file decoders and stored tables."""
