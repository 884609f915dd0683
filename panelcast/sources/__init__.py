"""Input readers and result storage for any file system that Spark supports."""
