"""End-to-end batch jobs that land, load and maintain the stored tables."""
