"""Writers and persistent tables for any Hadoop-compatible file system."""
