"""Jobs over landed source folders: models, per-query jobs, load, build and refresh."""
