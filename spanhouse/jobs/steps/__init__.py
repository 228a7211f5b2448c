"""Jobs that run a single load step on a full table, to inspect or benchmark it in isolation."""
