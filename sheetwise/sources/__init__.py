"""Reading raw tables, snapshots (extracts), landing-file parsers and profiles."""
