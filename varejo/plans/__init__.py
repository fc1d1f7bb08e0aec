"""Ready-made reports over a store folder and the jobs that write tables."""
