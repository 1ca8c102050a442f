"""Reports and jobs over a table folder, composed from sources and operators."""
