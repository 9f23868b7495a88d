"""Where trips and station snapshots come from: files, archives, topics, feeds."""
