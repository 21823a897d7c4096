"""Entity specs and the composed sync plans."""
