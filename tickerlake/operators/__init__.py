"""Pure ``DataFrame -> DataFrame`` transforms: no I/O, no actions."""
