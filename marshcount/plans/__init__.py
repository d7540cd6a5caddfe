"""End-to-end jobs and the named analyses built from the operators."""
