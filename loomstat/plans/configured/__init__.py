"""Config-driven jobs for any table, with columns and methods specified in a YAML or JSON file."""
