"""End-to-end jobs over a folder of raw extracts, the build, and the combined readouts."""
