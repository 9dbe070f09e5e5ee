"""Pipeline stages that read input paths, write output paths and report run metrics."""
