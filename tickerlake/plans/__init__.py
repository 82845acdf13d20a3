"""Jobs: operators wired to storage, one entry function per report or table."""
