"""Readers and writers: stored tables, landing CSV lines and folders, the store listing."""
