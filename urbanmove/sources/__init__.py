"""Feed definitions, CSV landing, staging with lineage and table access."""
