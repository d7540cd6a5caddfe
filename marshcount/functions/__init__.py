"""Column-level functions: calendar fields, map projection and planar geometry tests."""
