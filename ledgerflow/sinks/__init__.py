"""Publishers (JSON messages on file-backed topics) and table writers."""
