"""Jobs that load, validate and maintain the tables used by the analyses."""
