"""Sources and sinks: input tables, stored results, image files and text dumps."""
