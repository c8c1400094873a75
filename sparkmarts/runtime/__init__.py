"""Runtime utilities: session settings, shared scratch storage and concurrent actions."""
