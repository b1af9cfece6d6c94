"""What every job needs around its DataFrames: a session, a shared working folder, the file system and a log."""
