"""Column-level helpers: JSON documents held as VARIANT and local-time arithmetic."""
