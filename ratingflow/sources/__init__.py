"""Read from data folders and publish to output folders."""
