"""Jobs that rate horses and jockeys from finishing orders."""
