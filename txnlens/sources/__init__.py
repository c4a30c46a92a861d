"""Reading the input tables and export files, and publishing results."""
