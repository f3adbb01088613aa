"""Schema definitions, input table readers and job output folders."""
