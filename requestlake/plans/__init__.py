"""Jobs of (session, data folder): load, transform, explore and profile."""
