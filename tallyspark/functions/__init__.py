"""Column-level helpers: money, day ranges, repeatable hashes and guarded statistics."""
